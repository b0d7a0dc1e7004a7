"""Named streaming queries: run the stream over the work_lines table to the end
and return the final content of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affil.session import new_job_dir
from affil.streaming import jobs


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = new_job_dir(spark, name)
    return jobs.StreamPaths(sink=f"{root}/sink", checkpoint=f"{root}/checkpoint")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    # As a pattern the path may name one file as well as a folder of part files.
    return jobs.work_line_stream(spark, f"{base_dir.rstrip('/')}/work_lines.parque[t]", pattern="*")


def stream_extract_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relationship rows appended by the streaming extraction, once all lines are in."""
    paths = _paths(spark, "stream-relationships")
    jobs.stream_relationships(_lines(spark, base_dir), paths)
    return spark.read.parquet(paths.sink)


def stream_new_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each affiliation string with its first arrival, as emitted by the stream."""
    paths = _paths(spark, "stream-new-affiliations")
    jobs.stream_new_affiliations(_lines(spark, base_dir), paths)
    return jobs.first_arrivals(spark, paths.sink)


def stream_current_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relationship rows of the newest version of every work, kept current as works are delivered again."""
    paths = _paths(spark, "stream-works")
    jobs.stream_works(_lines(spark, base_dir), paths)
    return jobs.current_relationships(spark, paths.sink)


def ingest_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrival counts of lines with a DOI, late lines and lines without 'updated'."""
    paths = _paths(spark, "ingest-by-day")
    jobs.stream_daily_ingest(_lines(spark, base_dir), paths)
    return jobs.daily_totals(spark, paths.sink).select("day", "lines", "late_lines", "no_updated")
