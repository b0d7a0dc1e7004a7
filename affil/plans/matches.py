"""Queries over the match and failure lines that lookup runs appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.operators import matches
from affil.plans.common import current_matches, relationships, table
from affil.plans.extract import unique_strings
from affil.session import new_job_dir
from affil.sources.match_table import MatchTable


def latest_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current match per affiliation string; the last written line wins."""
    return current_matches(spark, base_dir)


def match_table_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each lookup run changed in the current match table, into which the runs are merged one by one."""
    lines = table(spark, base_dir, "matched_lines")
    kept = MatchTable(spark, new_job_dir(spark, "match-table"))
    report = []
    # One merge per lookup run.
    for run_id in sorted(r.run_id for r in lines.select("run_id").distinct().collect()):
        merged = kept.merge(lines.where(F.col("run_id") == run_id))
        size = kept.current().agg(F.count(F.lit(1)), F.countDistinct("ror_id")).first()
        report.append((run_id, merged.inserted, merged.changed, merged.confirmed, merged.malformed, *size))
    return spark.createDataFrame(report, "run_id int, inserted bigint, changed bigint, confirmed bigint, "
                                         "malformed bigint, strings bigint, organisations bigint")


def match_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings whose matched organisation changed between runs."""
    return matches.match_changes(table(spark, base_dir, "matched_lines")).select(
        "affiliation", "first_ror_id", "latest_ror_id", "distinct_ids", "writes")


def processed_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints already looked up: matched or failed in a committed line."""
    return matches.processed_fingerprints(table(spark, base_dir, "matched_lines"),
                                          table(spark, base_dir, "failed_lines"))


def resume_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct work affiliation strings still to be looked up."""
    uniq = unique_strings(relationships(spark, base_dir, with_hash=False))
    return matches.pending(uniq, processed_fingerprints(spark, base_dir)).select(
        "affiliation", "affiliation_hash")


def result_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings both matched and failed by appended runs, with the latest run of each."""
    return matches.result_conflicts(table(spark, base_dir, "matched_lines"),
                                    table(spark, base_dir, "failed_lines")).select(
        "affiliation", "latest_match_run", "latest_failure_run", "latest")


def affiliation_lookup_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct work affiliation string: matched, failed or pending, with its row counts.

    All three inputs are keyed by the affiliation string, so the joins line
    up on one partitioning of that key.
    """
    rel = relationships(spark, base_dir, with_hash=False)
    per = (rel.groupBy("affiliation")
           .agg(F.count(F.lit(1)).alias("rows"), F.count("existing_ror_id").alias("existing_rows")))
    m = current_matches(spark, base_dir, with_hash=False).select("affiliation", "ror_id")
    failed = (matches.well_formed_failures(table(spark, base_dir, "failed_lines"))
              .select("affiliation").distinct().withColumn("_failed", F.lit(True)))
    joined = per.join(m, "affiliation", "left").join(failed, "affiliation", "left")
    status = (F.when(F.col("ror_id").isNotNull(), "matched")
              .when(F.col("_failed"), "failed").otherwise("pending"))
    return joined.select("affiliation", status.alias("status"), "ror_id",
                         F.col("rows").cast("bigint").alias("rows"),
                         F.col("existing_rows").cast("bigint").alias("existing_rows"))


# The query stated in plain SQL, over the tables registered under their names.
MATCH_CHANGES_SQL = """
SELECT affiliation, arg_min(ror_id, (run_id, line_no)) AS first_ror_id,
       arg_max(ror_id, (run_id, line_no)) AS latest_ror_id,
       count(DISTINCT ror_id) AS distinct_ids, count(*) AS writes
FROM matched_lines WHERE affiliation IS NOT NULL AND ror_id IS NOT NULL
GROUP BY affiliation HAVING count(DISTINCT ror_id) >= 2
"""

RESULT_CONFLICTS_SQL = """
WITH m AS (SELECT affiliation, max(run_id) AS latest_match_run FROM matched_lines
           WHERE affiliation IS NOT NULL AND ror_id IS NOT NULL GROUP BY affiliation),
f AS (SELECT affiliation, max(run_id) AS latest_failure_run FROM failed_lines
      WHERE affiliation IS NOT NULL GROUP BY affiliation)
SELECT affiliation, latest_match_run, latest_failure_run,
       CASE WHEN latest_match_run >= latest_failure_run THEN 'matched' ELSE 'failed' END AS latest
FROM m JOIN f USING (affiliation)
"""
