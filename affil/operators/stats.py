"""Descriptive statistics of the published datasets: rates, top-k lists, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.functions.text import error_label


def ranked_top(counts: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``.

    The sort is a top-k (each task keeps k rows, then one merge), and the
    rank is numbered over those k rows only.
    """
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_organisations(matched: DataFrame, k: int = 20) -> DataFrame:
    counts = (matched.where(F.col("ror_id").isNotNull())
              .groupBy("ror_id").agg(F.count(F.lit(1)).alias("count")))
    return ranked_top(counts, k, [F.desc("count"), F.asc("ror_id")]).select("rank", "ror_id", "count")


def error_distribution(failed: DataFrame, k: int = 10) -> DataFrame:
    counts = (failed.select(error_label(F.col("error")).alias("label"))
              .groupBy("label").agg(F.count(F.lit(1)).alias("count")))
    return ranked_top(counts, k, [F.desc("count"), F.asc("label")]).select("rank", "label", "count")


def match_rate(matched: DataFrame, unique: DataFrame) -> DataFrame:
    """Match lines over distinct affiliation strings, and distinct matched ids."""
    lines = matched.agg(F.count(F.lit(1)).alias("match_lines"),
                        F.countDistinct("ror_id").alias("distinct_ror_ids"))
    uniq = unique.agg(F.count(F.lit(1)).alias("u"))
    n_unique = uniq.scalar()
    return lines.select(
        "match_lines", n_unique.alias("unique_affiliations"),
        F.when(n_unique > 0, F.col("match_lines") / n_unique).otherwise(F.lit(0.0)).alias("match_rate"),
        "distinct_ror_ids")


def existing_stats(aggregated: DataFrame) -> DataFrame:
    return aggregated.agg(F.countDistinct("affiliation_hash").alias("unique_affiliations"),
                          F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_records"))


def overlap_lines(matched: DataFrame, aggregated: DataFrame) -> DataFrame:
    """One row: match lines (non-null affiliation, repeats counted) whose fingerprint
    has a source assignment.  Lines are counted per string before hashing, so the
    fingerprint runs once per distinct string."""
    per_string = (matched.where(F.col("affiliation").isNotNull())
                  .groupBy("affiliation").agg(F.count(F.lit(1)).alias("_lines"))
                  .withColumn("affiliation_hash", fingerprint(F.col("affiliation"))))
    assigned = aggregated.select("affiliation_hash").distinct()
    return (per_string.join(assigned, "affiliation_hash", "left_semi")
            .agg(F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("overlap")))


def audit_rates(matched: DataFrame, aggregated: DataFrame, disagreements: DataFrame) -> DataFrame:
    overlap = overlap_lines(matched, aggregated)
    n_dis = disagreements.agg(F.count(F.lit(1))).scalar()
    o = F.col("overlap")
    agreement = F.when(o > 0, o - n_dis).otherwise(F.lit(0)).cast("bigint")
    return overlap.select(
        "overlap", n_dis.cast("bigint").alias("disagreements"),
        agreement.alias("agreement_count"),
        F.when(o > 0, (o - n_dis) / o).otherwise(F.lit(0.0)).alias("agreement_rate"),
        F.when(o > 0, n_dis / o).otherwise(F.lit(0.0)).alias("disagreement_rate"))


def disagreements_by_type(disagreements: DataFrame) -> DataFrame:
    return (disagreements.groupBy(F.coalesce(F.col("type"), F.lit("unknown")).alias("type"))
            .agg(F.count(F.lit(1)).alias("count")))


def disagreement_patterns(match_disagreements: DataFrame, k: int = 10) -> DataFrame:
    keys = ["existing_ror_id", "existing_ror_name", "matched_ror_id", "matched_ror_name"]
    counts = match_disagreements.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return ranked_top(counts, k, [F.desc("count")] + [F.asc(c) for c in keys]).select(
        "rank", *keys, "count")
