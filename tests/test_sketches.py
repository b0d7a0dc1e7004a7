"""Approximate queries against exact counts, within their stated error bounds."""

import os

import expected as X
from conftest import data_root
from affil.plans import extract


def _tables(ds):
    return X.Tables(os.path.join(data_root(), ds))


def test_approx_distinct_within_five_percent(spark):
    for ds in ("sf0.01", "odd"):
        t = _tables(ds)
        exact = X.approx_distinct_exact(t)
        got = {r.client_id: (r.distinct_affiliations, r.relationships)
               for r in extract.approx_distinct_affiliations(spark, t.base).collect()}
        assert set(got) == set(exact)
        for c, (d, n) in exact.items():
            assert got[c][1] == n
            assert abs(got[c][0] - d) <= 0.05 * d, (c, got[c], d)


def test_heavy_hitters_bounds(spark):
    for ds in ("sf0.01", "odd"):
        t = _tables(ds)
        counts, n = X.heavy_exact(t)
        got = {r.affiliation: r.est_rows for r in extract.approx_top_affiliations(spark, t.base).collect()}
        for a, c in counts.items():
            if c >= 0.001 * n:
                assert a in got
        for a, est in got.items():
            assert counts[a] >= 0.0005 * n
            assert abs(est - counts[a]) <= 0.0005 * n


def test_heavy_hitters_many_partitions(spark):
    """Summaries merged from many tasks keep the same guarantees."""
    from pyspark.sql import functions as F
    from affil.operators.sketches import heavy_hitters
    df = spark.range(0, 20000, 1, 16).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("a"))
    rows = df.collect()
    exact = {}
    for r in rows:
        exact[r.a] = exact.get(r.a, 0) + 1
    got = {r.a: r.est_count for r in heavy_hitters(df, "a", share=0.01, error=0.005).collect()}
    n = len(rows)
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n and abs(got[a] - exact[a]) <= 0.005 * n for a in got)


def test_heavy_hitters_small_batches(spark):
    """Many batches per task: the counters are cut after every batch and stay within bounds."""
    from pyspark.sql import functions as F
    from affil.operators.sketches import heavy_hitters
    # A hot value (a third of the rows), a warm one (a sixth) and a tail of
    # 5000 values of about three rows each, far more than the k counters.
    i = F.col("id")
    df = spark.range(0, 30000, 1, 4).select(
        F.when(i % 6 < 2, F.lit("hot")).when(i % 6 == 2, F.lit("warm"))
        .otherwise(F.concat(F.lit("t"), (i % 5000).cast("string"))).alias("a"))
    exact = {}
    for r in df.collect():
        exact[r.a] = exact.get(r.a, 0) + 1
    n = sum(exact.values())
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        got = {r.a: r.est_count for r in heavy_hitters(df, "a", share=0.01, error=0.004).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.006 * n and 0 <= exact[a] - got[a] <= 0.004 * n for a in got)
