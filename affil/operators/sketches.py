"""Frequent-items summary for heavy hitters without shuffling every distinct value.

Each task keeps a Misra-Gries summary of at most ``k`` counters: the counts
of each Arrow batch are added, and whenever more than k counters exist the
(k+1)-th largest count is subtracted from all and counters at or below zero
are dropped.  Each subtraction removes at least k+1 times its amount from
the task's total, so a value's counter is never above its true count in the
task and at most n_task / (k + 1) below it; memory stays at k counters plus
one batch.  Summed over tasks, an estimate is at most n / (k + 1) below the
true count.  With k + 1 >= 1 / error the estimate is within ``error * n``;
returning values whose estimate is at least ``(share - error) * n`` keeps
every value at or above ``share * n`` and none below ``(share - error) * n``.

The shuffle carries at most k + 1 rows per task.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_SUMMARY = StructType([
    StructField("value", StringType()),
    StructField("count", LongType()),
    StructField("is_total", LongType()),
])


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            col = batch.iloc[:, 0]
            n += len(col)
            vc = col.value_counts(dropna=True).astype("int64")
            counters = vc if counters.empty else counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        rows = pd.DataFrame({"value": counters.index.astype(object), "count": counters.values,
                             "is_total": 0})
        total = pd.DataFrame({"value": [None], "count": [n], "is_total": [1]})
        yield pd.concat([rows, total], ignore_index=True).astype({"count": "int64",
                                                                  "is_total": "int64"})
    return run


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the rows, as (column, est_count)."""
    k = int(math.ceil(1.0 / error))
    summary = df.select(F.col(column).cast("string").alias("v")).mapInPandas(_summarise(k), _SUMMARY)
    merged = summary.groupBy("value", "is_total").agg(F.sum("count").alias("count"))
    total = merged.where(F.col("is_total") == 1).select(F.sum("count"))
    threshold = total.scalar() * F.lit(share - error)
    return (merged.where((F.col("is_total") == 0) & (F.col("count") >= threshold))
            .select(F.col("value").alias(column), F.col("count").cast("bigint").alias("est_count")))
