"""Shared inputs of the queries: the tables and the derived relationship rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affil.operators import extract, matches, registry
from affil.session import configure
from affil.sources.tables import read_table


# Tables whose rows carry costly per-row work (JSON parsing of lines and
# response bodies).
PARSED_TABLES = ("work_lines", "lookup_attempts")


# Session setting: partitions to deal the rows of these tables to before they are parsed.
PARSE_PARTITIONS = "spark.affil.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows to as many partitions as ``spark.affil.parsePartitions`` says, if it is set.

    A small table stored as one row group scans as one task, and the JSON parse after it
    would run on one core.  Leave it unset for large tables: they scan as many splits, and
    dealing them out would shuffle the raw text.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = read_table(spark, base_dir, name)
    return spread(df) if name in PARSED_TABLES else df


def relationships(spark: SparkSession, base_dir: str, keep: list[str] | None = None,
                  with_hash: bool = True) -> DataFrame:
    """Relationship rows of all work lines, with the requested line columns."""
    return extract.relationships(table(spark, base_dir, "work_lines"),
                                 keep=keep or [], with_hash=with_hash)


def names(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.display_names(table(spark, base_dir, "org_registry"))


def current_matches(spark: SparkSession, base_dir: str, with_hash: bool = True) -> DataFrame:
    return matches.latest_match(table(spark, base_dir, "matched_lines"), with_hash=with_hash)
