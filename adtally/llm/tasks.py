"""Helpers for running NumPy and Arrow code in Spark tasks and drawing bounded samples for model fitting."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from adtally.shipping import ship_library

BLOCK_SIZE = 1 << 19


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Slice a string or list array into blocks of about ``block_size`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1) // block_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(values)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Mapping], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives one Arrow array per input and returns the new columns by name. It is called on small blocks,
    sized by the first input, which bounds memory use and keeps its arrays in the CPU cache.
    """
    ship_library(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_in_blocks(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for block in iter_block_slices(columns[0]):
            outputs = compute(*(column[block] for column in columns))
            arrays = [pa.array(outputs[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    compute_udf = arrow_udf(compute_in_blocks, struct_type).asNondeterministic()
    temp_col = unique_column_name(df, "computed")
    result_df = df.withColumn(temp_col, compute_udf(*inputs))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in struct_type.names}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a key that sorts by ``doc_id`` and uses the text hash to distinguish null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``keys``, so the result is independent of partitioning.

    Rows are pre-filtered to about twice the limit, so the cost of the sort does not grow with the table.
    """
    uniform_hash = pmod(xxhash64(lit("sample"), *keys), lit(1 << 52)) / (1 << 52)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(uniform_hash < fraction).orderBy(uniform_hash, *keys).limit(limit)
