"""Lookup queries: attempt outcomes, the resolution cascade, run reports and request URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.functions import http
from affil.functions.fingerprint import fingerprint
from affil.operators import lookup
from affil.plans.common import table


def _outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.attempt_outcomes(table(spark, base_dir, "lookup_attempts"))


def attempt_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged attempts reduced to one outcome per request with the retry rules."""
    return _outcomes(spark, base_dir).select(*lookup.OUTCOME_COLUMNS)


def chosen_organisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organisation the service chose in each successful response body."""
    return lookup.chosen_organisations(table(spark, base_dir, "lookup_attempts"))


def resolve_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every looked-up string resolved with the single-search cascade."""
    return lookup.resolve(_outcomes(spark, base_dir), fallback=False)


def resolve_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every looked-up string resolved with the fallback to multi-result search."""
    return lookup.resolve(_outcomes(spark, base_dir), fallback=True)


def lookup_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings the fallback cascade left without an organisation, with the error."""
    failed = resolve_with_fallback(spark, base_dir).where(F.col("status") == "failed")
    return failed.select("affiliation", fingerprint(F.col("affiliation")).alias("affiliation_hash"),
                         "error")


def lookup_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests the fallback cascade needed per string, and whether it is decided."""
    return lookup.rounds(_outcomes(spark, base_dir))


def lookup_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: requests, attempts, retries, waiting, unfinished requests, strings, stopped."""
    runs = table(spark, base_dir, "lookup_runs")
    per_run = (_outcomes(spark, base_dir).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.sum("attempts").alias("attempts"),
                    F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
                    F.sum("wait_seconds").alias("wait_seconds"),
                    F.count(F.when(F.col("outcome").isNull(), 1)).alias("unfinished"),
                    F.countDistinct("affiliation").alias("affiliations")))
    counts = ["requests", "attempts", "retried", "wait_seconds", "unfinished", "affiliations"]
    return runs.join(per_run, "run_id", "left").select(
        "run_id", F.col("finished_at").isNull().alias("stopped"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def stopped_run_redo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings of each stopped run, and whether the run that resumed it requested them again."""
    runs = table(spark, base_dir, "lookup_runs")
    resumers = (runs.where(F.col("resumes_run").isNotNull())
                .groupBy(F.col("resumes_run").alias("run_id")).agg(F.min("run_id").alias("resumed_by")))
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id").join(resumers, "run_id", "left")
    # Each run that matters, with the stopped run that its requests count for: its own or the one it resumed.
    concerned = (stopped.select("run_id", F.col("run_id").alias("stopped_run"), "resumed_by", F.lit(False).alias("again"))
                 .unionByName(stopped.where(F.col("resumed_by").isNotNull()).select(
                     F.col("resumed_by").alias("run_id"), F.col("run_id").alias("stopped_run"), "resumed_by",
                     F.lit(True).alias("again"))))
    asked = table(spark, base_dir, "lookup_attempts").select("run_id", "affiliation").join(concerned, "run_id")
    return (asked.groupBy(F.col("stopped_run").alias("run_id"), "affiliation", "resumed_by")
            .agg(F.max("again").alias("redone"), F.min("again").alias("_only_again"))
            .where(~F.col("_only_again")).drop("_only_again"))


def request_urls_for(pending: DataFrame, base: str = http.DEFAULT_BASE_URL) -> DataFrame:
    """The four request URLs of every pending string."""
    reqs = F.array(*[F.struct(F.lit(k).alias("kind"),
                              http.request_url(base, F.col("affiliation"), k).alias("url"))
                     for k in http.KINDS])
    return pending.select("affiliation", F.inline(reqs))


def request_urls(spark: SparkSession, base_dir: str, base: str = http.DEFAULT_BASE_URL) -> DataFrame:
    """Request URLs of the four kinds for every string still pending lookup."""
    from affil.plans.matches import resume_pending
    return request_urls_for(resume_pending(spark, base_dir), base)


def lookup_job(spark: SparkSession, base_dir: str, fallback: bool = False) -> DataFrame:
    """Run the lookup stage and return the rows it committed (matches and failures)."""
    from affil.plans.jobs import run_lookup
    from affil.session import new_job_dir
    out = run_lookup(spark, base_dir, new_job_dir(spark, "lookup"), fallback=fallback)
    return out.committed().select("affiliation", "affiliation_hash", "ror_id", "error")


# The query stated in plain SQL, over the tables registered under their names.
LOOKUP_RUN_REPORT_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM lookup_attempts),
req AS (
  SELECT run_id, affiliation, kind, count(*) AS attempts,
         sum(CASE WHEN status = 429 THEN coalesce(retry_after, pow(2, attempt)::bigint)
                  WHEN status IS NULL AND attempt < 2 THEN pow(2, attempt)::bigint ELSE 0 END) AS wait_seconds,
         bool_or((status IS NOT NULL AND status <> 429) OR (status IS NULL AND attempt = 2)) AS terminal,
         bool_or(attempt = 2) AS reached_last
  FROM a GROUP BY run_id, affiliation, kind),
per AS (
  SELECT run_id, count(*) AS requests, sum(attempts) AS attempts,
         count(*) FILTER (WHERE attempts > 1) AS retried, sum(wait_seconds) AS wait_seconds,
         count(*) FILTER (WHERE NOT terminal AND NOT reached_last) AS unfinished,
         count(DISTINCT affiliation) AS affiliations
  FROM req GROUP BY run_id)
SELECT r.run_id, r.finished_at IS NULL AS stopped,
       coalesce(requests, 0)::bigint AS requests, coalesce(attempts, 0)::bigint AS attempts,
       coalesce(retried, 0)::bigint AS retried, coalesce(wait_seconds, 0)::bigint AS wait_seconds,
       coalesce(unfinished, 0)::bigint AS unfinished, coalesce(affiliations, 0)::bigint AS affiliations
FROM lookup_runs r LEFT JOIN per USING (run_id)
"""

STOPPED_RUN_REDO_SQL = """
WITH stopped AS (SELECT run_id FROM lookup_runs WHERE finished_at IS NULL),
resumer AS (SELECT resumes_run AS run_id, min(run_id) AS resumed_by FROM lookup_runs
            WHERE resumes_run IS NOT NULL GROUP BY resumes_run),
pairs AS (SELECT DISTINCT run_id, affiliation FROM lookup_attempts WHERE run_id IN (SELECT run_id FROM stopped)),
asked AS (SELECT DISTINCT run_id, affiliation FROM lookup_attempts)
SELECT p.run_id, p.affiliation, r.resumed_by,
       coalesce(EXISTS (SELECT 1 FROM asked q WHERE q.run_id = r.resumed_by AND q.affiliation = p.affiliation),
                false) AS redone
FROM pairs p LEFT JOIN resumer r USING (run_id)
"""
