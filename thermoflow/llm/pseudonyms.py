"""Replace personal numbers, dates and addresses by keyed pseudonyms.

A value is only replaced if it is valid: card numbers by their check digit,
addresses of machines by their ranges, dates by the calendar. The replacement
is a keyed permutation of all values of the same format (a Feistel network), so
it has the same shape and is valid again, different values stay different, and
equal values get the same pseudonym in every document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.columns import let

ROUNDS = 8

#: How the kinds of values look; none has a capturing group.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z0-9-]*[A-Za-z0-9]"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
CARD = r"(?<![\w.])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4})(?![\w]|\.\d)"
MACHINE = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
SECRET = r"""(?<=["'])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?=["'])"""
ANY = "|".join((EMAIL, PHONE, MACHINE, DATE, CARD, SECRET))

#: Dates from 1900-01-01 on that are permuted, as a square: 270 * 270 days.
_DAYS_SIDE = 270


def permute(values: Column, sizes: Column, key: str) -> Column:
    """Keyed permutation of number lists; item i stays within 0..sizes[i]-1.

    Two halves are changed in turn, each by a digest of the key and the other.
    Lists of one item are only shifted by the key.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def mixed(part: Column, limits: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), turn.cast("string"), F.array_join(other, ",")), 512)
        return let(digest, lambda d: F.transform(part, lambda v, i: F.pmod(
            v + F.conv(F.substring(d, 4 * (i % 32) + 1, F.lit(4)), 16, 10).cast("int"), F.get(limits, i))))

    def turned(halves: Column, turn: Column) -> Column:
        first = mixed(halves.a, F.slice(sizes, F.lit(1), half), halves.b, turn)
        return let(first, lambda a: F.struct(a.alias("a"), mixed(
            halves.b, F.slice(sizes, half + 1, F.size(sizes)), a, turn).alias("b")))

    start = F.struct(F.slice(values, F.lit(1), half).alias("a"),
                     F.slice(values, half + 1, F.size(values)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turned,
                       lambda halves: F.concat(halves.a, halves.b))


def permute_text(value: Column, key: str, hexadecimal: bool = False) -> Column:
    """Keyed permutation of strings; each character stays of its kind.

    Digits, lower-case and upper-case letters stay such; others are unchanged.
    With ``hexadecimal``, digits and a-f (or A-F) are one kind.
    """
    def kind(c: Column) -> Column:
        if hexadecimal:
            return F.when(value == F.upper(value), "0123456789ABCDEF").otherwise("0123456789abcdef")
        return (F.when(c.rlike("[0-9]"), string.digits).when(c.rlike("[a-z]"), string.ascii_lowercase)
                .when(c.rlike("[A-Z]"), string.ascii_uppercase).otherwise(c))

    signs = F.transform(F.split(value, ""), lambda c: F.struct(c.alias("c"), kind(c).alias("kind")))
    return let(signs, lambda s: F.array_join(F.zip_with(
        F.transform(s, lambda x: x.kind),
        permute(F.transform(s, lambda x: F.instr(x.kind, x.c) - 1),
                F.transform(s, lambda x: F.length(x.kind)), key),
        lambda signs_of, v: F.substring(signs_of, v + 1, F.lit(1))), ""))


def luhn(digits: Column) -> Column:
    """Check sum of a card number, 0 if it is valid."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0).cast("bigint"), lambda total, d: total + d) % 10


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")

    def renewed(plain: Column) -> Column:
        body = permute_text(F.substring(plain, F.lit(1), F.length(plain) - 1), f"card/{key}")
        return let(body, lambda b: F.concat(
            b, ((10 - luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))

    gap = F.regexp_extract(value, r"\D", 0)
    return F.when(luhn(digits) == 0, F.regexp_replace(
        let(digits, renewed), F.lit(r"(\d{4})(?=\d)"),
        F.when(gap == "", "$1").otherwise(F.concat(F.lit("$1"), gap)))).otherwise(value)


def _machine(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    return let(parts, lambda p: F.when(F.forall(p, lambda n: n < 256), F.array_join(permute(
        p, F.array_repeat(F.lit(256), 4), f"machine/{key}"), ".")).otherwise(value))


def _date(value: Column, key: str) -> Column:
    def moved(layout: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit("1900-01-01").cast("date"))

        def other(d: Column) -> Column:
            side = F.lit(_DAYS_SIDE)
            pair = permute(F.array(F.floor(d / side).cast("int"), d % side), F.array(side, side), f"date/{key}")
            return let(pair, lambda p: F.date_format(F.date_add(
                F.lit("1900-01-01").cast("date"), F.get(p, 0) * side + F.get(p, 1)), layout))

        return let(day, lambda d: F.when(d.between(0, _DAYS_SIDE ** 2 - 1), other(d)).otherwise(value))

    return (F.when(value.contains("-"), moved("yyyy-MM-dd"))
            .when(value.contains("/"), moved("dd/MM/yyyy")).otherwise(moved("dd.MM.yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; the value itself if it is not valid."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    country = F.regexp_extract(value, r"^\+\d{1,3}?(?=\D)|^\+\d{1,2}", 0)
    return (F.when(value.contains("@"), F.concat_ws("@", permute_text(name, f"email/{key}"), host))
            .when(value.startswith("+"), F.concat(country, permute_text(
                F.substring(value, F.length(country) + 1, F.length(value)), f"phone/{key}")))
            .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _machine(value, key))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$|^\d\d[/.]\d\d[/.]\d{4}$"), _date(value, key))
            .when(value.rlike(r"^[\d -]{13,19}$"), _card(value, key))
            .otherwise(permute_text(value, f"secret/{key}", hexadecimal=True)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced by pseudonyms.

    Replaced are e-mail names, telephone numbers after the country code, IPv4
    addresses, dates from 1900 to July 2099, card numbers and quoted keys of 32
    or more hexadecimal digits. Everything else stays as it is, numbers that
    fail their check included. ``n_replaced`` is added: the values that changed.

    All other columns and all rows are kept. Null and empty texts stay so, with
    0 replaced. Whoever holds ``key`` can link pseudonyms to values; keep it
    secret, and use the same key for documents that are to stay linked.
    """
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = let(values, lambda found: F.struct(
        found.alias("old"), F.transform(found, lambda v: pseudonym(v, key)).alias("new")))

    def joined(v: Column) -> Column:
        parts = F.zip_with(F.split(text, ANY), v.new,
                           lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
        differ = F.size(F.filter(F.zip_with(v.old, v.new, lambda a, b: a != b), lambda x: x))
        return F.struct(F.array_join(parts, "").alias("text"), differ.cast("long").alias("n_replaced"))

    plain = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    done = F.when(text.rlike(r"\d|@|[\"'][0-9A-Fa-f]{32}"), let(changed, joined)).otherwise(plain)
    others = [c for c in documents.columns if c not in ("text", "n_replaced")]
    order = [c for c in documents.columns if c != "n_replaced"] + ["n_replaced"]
    return documents.select(*others, F.inline(F.array(done))).select(*order)
