"""Writers: CSV folders with a declared schema, topics, key-value hashes,
search indexes, database upserts and user sinks."""
