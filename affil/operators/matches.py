"""Match and failure lines written by lookup runs.

Runs append to the same files, so an affiliation string can have several
match lines; the last written line (highest (run_id, line_no)) is current.
A failure also counts as processed: resumed runs never retry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affil import session
from affil.functions.fingerprint import fingerprint


def well_formed_matches(lines: DataFrame) -> DataFrame:
    """Match lines with both affiliation and ror_id (others are malformed)."""
    return lines.where(F.col("affiliation").isNotNull() & F.col("ror_id").isNotNull())


def well_formed_failures(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("affiliation").isNotNull())


def latest_match(lines: DataFrame, with_hash: bool = True) -> DataFrame:
    """One current match per affiliation string: the last written line wins.

    ``max_by`` over the write order is a partial aggregation, so a string
    written by every run is reduced map-side before the shuffle.
    """
    order = F.struct("run_id", "line_no")
    latest = (well_formed_matches(lines).groupBy("affiliation")
              .agg(F.max_by(F.struct("ror_id", "run_id"), order).alias("_m"))
              .select("affiliation", F.col("_m.ror_id").alias("ror_id"),
                      F.col("_m.run_id").alias("run_id")))
    if with_hash:
        latest = latest.withColumn("affiliation_hash", fingerprint(F.col("affiliation")))
        return latest.select("affiliation", "affiliation_hash", "ror_id", "run_id")
    return latest


def upsert_matches(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge match lines into a table with one winning line per affiliation.

    Both hold affiliation, ror_id, run_id and line_no; the result has the columns of ``current``,
    with the later line winning per affiliation.  Applying it run by run gives the same
    table as ``latest_match`` over all lines.
    """
    cols = current.columns
    both = current.unionByName(well_formed_matches(incoming).select(*cols))
    return (both.groupBy("affiliation").agg(F.max_by(F.struct(*cols), F.struct("run_id", "line_no")).alias("_m"))
            .select("_m.*"))


def match_changes(lines: DataFrame) -> DataFrame:
    """Strings whose matched id changed between lines: first and latest id, distinct ids, writes."""
    order = F.struct("run_id", "line_no")
    return (well_formed_matches(lines).groupBy("affiliation")
            .agg(F.min_by("ror_id", order).alias("first_ror_id"),
                 F.max_by("ror_id", order).alias("latest_ror_id"),
                 F.countDistinct("ror_id").alias("distinct_ids"),
                 F.count(F.lit(1)).alias("writes"))
            .where(F.col("distinct_ids") >= 2))


def processed_strings(matched: DataFrame, failed: DataFrame) -> DataFrame:
    """Distinct affiliation strings already looked up (matched or failed)."""
    return (well_formed_matches(matched).select("affiliation")
            .unionByName(well_formed_failures(failed).select("affiliation"))
            .distinct())


def processed_fingerprints(matched: DataFrame, failed: DataFrame) -> DataFrame:
    """Distinct fingerprints of processed strings (strings are de-duplicated before hashing)."""
    return (processed_strings(matched, failed)
            .select(fingerprint(F.col("affiliation")).alias("affiliation_hash"))
            .distinct())


# Bytes of one fingerprint in a broadcast table, with its row's overhead.
FINGERPRINT_ROW_BYTES = 64


def pending(unique: DataFrame, processed: DataFrame, rows: int | None = None) -> DataFrame:
    """Unique strings whose fingerprint has not been processed.

    Processed fingerprints grow with every run.  When ``rows``, the number of ``unique`` strings, is known
    and they fit the broadcast limit, the strings go to the processed fingerprints: those are only
    scanned where they lie, and what is shuffled does not exceed the strings asked about.
    """
    done = processed.select("affiliation_hash")
    if rows is not None and rows * FINGERPRINT_ROW_BYTES <= session.BROADCAST_LIMIT_BYTES:
        done = done.join(F.broadcast(unique.select("affiliation_hash")), "affiliation_hash", "left_semi").distinct()
    return unique.join(done, "affiliation_hash", "left_anti")


def result_conflicts(matched: DataFrame, failed: DataFrame) -> DataFrame:
    """Strings both matched and failed, with the latest run of each outcome."""
    m = (well_formed_matches(matched).groupBy("affiliation")
         .agg(F.max("run_id").alias("latest_match_run")))
    f = (well_formed_failures(failed).groupBy("affiliation")
         .agg(F.max("run_id").alias("latest_failure_run")))
    return (m.join(f, "affiliation")
            .withColumn("latest", F.when(F.col("latest_match_run") >= F.col("latest_failure_run"),
                                         "matched").otherwise("failed")))
