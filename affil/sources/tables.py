"""The job's stored input tables, one Parquet dataset each under a base folder.

work_lines      one row per delivered JSON line (file_path, line_no, value, client_id, landed_at)
org_registry    organisation registry dump (org_id, names, status, country_code, established, dump_seq)
lookup_runs     runs of the lookup job (run_id, started_at, finished_at, fallback_multi, resumes_run)
lookup_attempts one row per HTTP attempt of the lookup job
matched_lines   lines of the match files, appended across runs
failed_lines    lines of the failure files, appended across runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "work_lines", "org_registry", "lookup_runs", "lookup_attempts",
    "matched_lines", "failed_lines",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base_dir, name))
