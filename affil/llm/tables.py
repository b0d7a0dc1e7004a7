"""Stage tables: results written once to the shared folder and read again; rows of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from affil.session import new_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and
    read back, so that later steps neither recompute it nor depend on an
    executor that may be lost."""
    spark: SparkSession = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after the other."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of ``size`` rows."""
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
