"""Organisation registry: one display name per organisation id, and dump validation.

The registry is a dump of records in dump order (``dump_seq``); a later
record for the same id replaces an earlier one.  The display name is the
first name whose ``types`` holds ``ror_display``, else the first name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_NAME = "Unknown"
ROR_PREFIX = "https://ror.org/0"


def display_name(names) -> F.Column:
    """Display name from a names array (first ``ror_display`` entry, else the first entry)."""
    names = F.col(names) if isinstance(names, str) else names
    display = F.filter(names, lambda n: F.array_contains(n.types, F.lit("ror_display")))
    return F.when(F.size(display) > 0, F.get(display, 0).value).otherwise(F.get(names, 0).value)


def latest_records(registry: DataFrame) -> DataFrame:
    """One record per org_id: the one with the highest dump_seq (partial aggregation, no sort)."""
    return (registry.groupBy("org_id")
            .agg(F.max_by("names", "dump_seq").alias("names")))


def display_names(registry: DataFrame) -> DataFrame:
    """(ror_id, ror_name) for every org_id whose latest record has names."""
    latest = latest_records(registry)
    return (latest.where(F.size("names") > 0)
            .select(F.col("org_id").alias("ror_id"), display_name("names").alias("ror_name")))


def with_name(df: DataFrame, id_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """Left-join the display name of ``id_col``; ids without a name get 'Unknown'.

    The name table has one row per id, so the join never multiplies rows.  It
    is small next to the data, and adaptive execution broadcasts it once its
    real size is known; beyond the broadcast limit it is a sort-merge join,
    and a hot id is split by skew handling.
    """
    lookup = names.select(F.col("ror_id").alias("_nid"), F.col("ror_name").alias("_nname"))
    joined = df.join(lookup, df[id_col] == lookup["_nid"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_nname"), F.lit(UNKNOWN_NAME))).drop(
        "_nid", "_nname")


def unusable_records(registry: DataFrame) -> DataFrame:
    """Records that a strict load refuses: without an id, without names, or with a name that lacks its text or types."""
    incomplete = F.exists("names", lambda n: n.isNull() | n.value.isNull() | n.types.isNull())
    return registry.where(F.col("org_id").isNull() | F.col("names").isNull() | incomplete)


def validation_problems(registry: DataFrame) -> DataFrame:
    """Records with a problem: superseded, no_names, no_display or bad_id (first that applies).

    Copies of one record (same dump_seq) are reported once.
    """
    records = registry.select("dump_seq", "org_id", "names").dropDuplicates(["dump_seq"])
    latest_seq = F.max("dump_seq").over(Window.partitionBy("org_id"))
    has_display = F.exists("names", lambda n: F.coalesce(
        F.array_contains(n.types, F.lit("ror_display")), F.lit(False)))
    problem = (F.when(F.col("dump_seq") < F.col("_latest"), "superseded")
               .when(F.col("names").isNull() | (F.size("names") == 0), "no_names")
               .when(~has_display, "no_display")
               .when(~F.col("org_id").startswith(ROR_PREFIX), "bad_id"))
    return (records.withColumn("_latest", latest_seq)
            .select("dump_seq", "org_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
