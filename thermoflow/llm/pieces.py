"""SentencePiece encoding and decoding by a table of distinct words.

The model writes a space as a marker, and none of its pieces goes on after a word
into the next marker. So each stretch of markers with the word behind it is encoded
on its own: a distinct one once for a group of input partitions, and its ids are
joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.bpe import encode_by_word
from thermoflow.workers import ship_by_value

#: What stands for a space in pieces.
MARKER = "▁"
#: Markers and the word behind them.
MARKED_WORD = f"{MARKER}+[^{MARKER}]*"
#: Documents that are decoded at a time.
SENT = 256


def read_model(path: str) -> bytes:
    """The bytes of a model file, checked to have no piece that crosses into a marker."""
    import sentencepiece

    with open(path, "rb") as file:
        data = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    crossing = [p for p in map(model.id_to_piece, range(len(model))) if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"pieces that cross a marker: {crossing[:5]}")
    return data


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text with the end id behind them: ``(doc_id, ids)``.

    documents: ``doc_id`` (long, not null), ``text``; further columns are ignored.
    The ids are those that the library gives for the whole text, without sampling.
    A null or empty text has the end id only. Names of control pieces in a text are
    text. Repeated rows are each encoded. An empty table gives no rows.
    """
    import sentencepiece

    def load() -> Callable[[str], list[int]]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        alone = [pieces.piece_to_id(MARKER)]
        # The library puts the first marker before a text itself, unless the text is empty.
        return lambda word: pieces.encode(word[1:]) if len(word) > 1 else alone

    end = sentencepiece.SentencePieceProcessor(model_proto=model).eos_id()
    marked = F.when(F.length("text") > 0, F.concat(F.lit(MARKER), F.translate("text", " ", MARKER))).otherwise("")
    coded = encode_by_word(documents.select("doc_id", marked.alias("text")), MARKED_WORD, load)
    return coded.select("doc_id", F.array_append("ids", F.lit(end)).alias("ids"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded`` to rows with ``ids``: the text that the library reads from them.

    Null ids give null, no ids or the end id alone an empty text. Bytes that form no
    character become replacement characters; an unknown id is an error.
    """
    ship_by_value()
    names = encoded.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in (whole.slice(at, SENT) for whole in batches for at in range(0, whole.num_rows, SENT)):
            texts = [None if ids is None else pieces.decode(ids.tolist()) if len(ids) else ""
                     for ids in (row.values and row.values.to_numpy() for row in batch.column(names.index("ids")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(read, encoded.withColumn("decoded", F.lit("")).schema)
