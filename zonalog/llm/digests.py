"""SHA-256 digests of texts that are stored in chunks and may be too large to concatenate."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2
from pyspark.sql.pandas.types import to_arrow_schema

_ROW_BATCH_SIZE = 256


def concat_sha256(
    chunks_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column,
    text_cols: Sequence[str],
    *,
    is_whole: Column,
    sums: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return, per key, the hex digest of each of ``text_cols`` concatenated in order and the total of each of ``sums``.

    A chunk flagged by ``is_whole`` must be the only one for its key, and is hashed without a shuffle. Other chunks are
    sorted and hashed incrementally. SHA-256 is sequential, so all chunks for a key are streamed through a single task,
    but the full text is never held in memory.
    """
    whole_df = chunks_df.where(is_whole).select(
        *key_cols, *(sha2(name, 256).alias(name) for name in text_cols), *sums
    )
    schema = whole_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_group(key: dict, rows: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in text_cols}
        totals = dict.fromkeys(sums, 0)
        for i, row in enumerate(rows):
            for name in text_cols:
                hashers[name].update(((separator if i else "") + row[name]).encode())
            for name in sums:
                totals[name] += row[name]
        return (
            key
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
            | totals
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        results = (
            hash_group(*group)
            for group in groupby(
                rows, lambda row: {name: row[name] for name in key_cols}
            )
        )
        while output_rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_df = (
        chunks_df.where(~is_whole)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, order_by)
    )
    return whole_df.unionByName(
        sorted_df.select(*key_cols, *text_cols, *sums).mapInArrow(
            hash_partition, schema
        )
    )
