"""Helpers of the corpus operators: batch-wise Python columns and written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.session import storage_root

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage: a lost executor costs the readers of the table nothing
    but a second read, and a table that several plans use is computed once.
    """
    path = f"{storage_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: str) -> str:
    """A-Z in lower case, every other character as it is."""
    return text.encode().lower().decode()


def _slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``slice_bytes`` of text, so that long texts don't pile up in a worker."""
    size = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) or pa.types.is_binary(column.type):
            size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(size) - size) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_columns(df: DataFrame, make: Callable[[], Callable[..., list]], schema: StructType,
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a Python function of whole columns to every row of ``df``.

    ``make`` runs once in each task and returns the function, which gets one
    list for each column and returns one list (or Arrow array) for each field
    of ``schema``. It gets rows with about ``slice_bytes`` of text at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        apply = None
        for batch in batches:
            apply = apply or make()
            for part in _slices(batch, slice_bytes):
                out = apply(*[c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for v, f in zip(out, fields)],
                    schema=fields)

    return df.mapInArrow(run, schema)
