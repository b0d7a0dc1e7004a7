"""Streaming jobs over arriving work lines.

* relationships: append-only extraction into a Parquet file sink.  The sink
  and the checkpoint together commit each micro-batch exactly once.
* new affiliations: each string is emitted the first time it arrives, and again
  only if a later batch holds a line that landed earlier; ``first_arrivals``
  reads the earliest.  Each micro-batch is reduced to (string, earliest landing)
  with partial aggregation, the strings already emitted are removed (a broadcast
  of the batch's strings when their counted size allows, so the emitted set is
  only scanned), and the rest is written as the batch's own partition; a
  replayed batch overwrites only its own partition, so the output stays
  exactly-once across restarts.
* works: each micro-batch is reduced to the newest version of each work and
  written as the batch's own partition; ``current_relationships`` reads the
  rows of the newest version over all batches, so a newer one replaces them.
* daily ingest counts: each micro-batch writes its per-day partial counts
  into its own partition; the daily totals are the sum over batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from affil.functions.fingerprint import fingerprint
from affil.functions.json_fields import string_at
from affil.operators import extract
from affil.session import BROADCAST_LIMIT_BYTES, broadcast_within_limit, configure, read_if_present, read_written

WORK_LINE_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("client_id", StringType()),
    StructField("landed_at", TimestampType()),
])

LATE_AFTER_SECONDS = 2 * 86400


def work_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Work-line Parquet files arriving in ``folder``, oldest first, as a stream.

    ``folder`` may be a path pattern that names a single file."""
    configure(spark)
    reader = spark.readStream.schema(WORK_LINE_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


@dataclass
class StreamPaths:
    sink: str
    checkpoint: str


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def stream_relationships(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append the relationship rows of arriving lines to a Parquet sink."""
    rel = extract.relationships(lines, keep=[]).select(*extract.RELATIONSHIP_COLUMNS)
    writer = (rel.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.sink))
    return _run(writer, available_now)


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch as partition batch_id=N, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(sink))


def _earlier_batches(spark: SparkSession, sink: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    done = read_if_present(spark, sink)
    return None if done is None else done.where(F.col("batch_id") < batch_id).select(*columns)


def _unseen(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``firsts`` whose string is not in ``seen`` (emitted so far), or only with a later landing.

    The batch's distinct strings are counted with their bytes.  When they fit
    the broadcast limit, the emitted strings are scanned once against them
    (broadcast semi-join, no shuffle of the emitted set), and the few strings
    found are removed from the batch (again broadcast).  Otherwise both
    sides are shuffled by string.
    """
    size = firsts.agg(F.coalesce(F.sum(F.octet_length("affiliation") + F.lit(96)), F.lit(0))
                      .alias("b")).first()["b"]
    strings = firsts.select("affiliation")
    seen = seen.select(F.col("affiliation").alias("_string"), F.col("first_landed_at").alias("_at"))
    no_later = (F.col("affiliation") == F.col("_string")) & (F.col("_at") <= F.col("first_landed_at"))
    if size > BROADCAST_LIMIT_BYTES:
        return firsts.join(seen, no_later, "left_anti")
    known = (seen.join(broadcast_within_limit(strings, size), F.col("affiliation") == F.col("_string"), "left_semi")
             .groupBy("_string").agg(F.min("_at").alias("_at")))
    return firsts.join(broadcast_within_limit(known, size), no_later, "left_anti")


def stream_new_affiliations(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Emit (affiliation, affiliation_hash, first_landed_at) per new string (see ``first_arrivals``)."""
    rel = extract.relationships(lines, keep=["landed_at"], with_hash=False)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = (batch.groupBy("affiliation").agg(F.min("landed_at").alias("first_landed_at"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            seen = _earlier_batches(spark, paths.sink, batch_id, ["affiliation", "first_landed_at"])
            fresh = firsts if seen is None else _unseen(firsts, seen)
            new = fresh.select("affiliation",
                               fingerprint(F.col("affiliation")).alias("affiliation_hash"),
                               "first_landed_at")
            _write_batch(new, paths.sink, batch_id)
        finally:
            firsts.unpersist()

    writer = rel.writeStream.foreachBatch(emit).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


ARRIVALS = "affiliation string, affiliation_hash string, first_landed_at timestamp, batch_id bigint"


def first_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """One row per emitted string, with its earliest landing over all batches."""
    return (read_written(spark, sink, ARRIVALS).groupBy("affiliation")
            .agg(F.min("affiliation_hash").alias("affiliation_hash"), F.min("first_landed_at").alias("first_landed_at")))


VERSION = ("updated", "landed_at", "file_path", "line_no")
WORKS = ("doi string, updated decimal(38,0), landed_at timestamp, file_path string, line_no bigint, value string, "
         "batch_id bigint")


def _newest(works: DataFrame) -> DataFrame:
    """The newest version of each work; lines with an empty DOI identify no work and all stay."""
    version = F.struct(*VERSION)
    # Each line with an empty DOI is a group of its own, so they do not meet in one task.
    own = F.when(F.col("doi") == "", version)
    return (works.groupBy("doi", own.alias("_own")).agg(F.max_by(F.struct(*VERSION, "value"), version).alias("_n"))
            .select("doi", "_n.*"))


def stream_works(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the newest version of every work that arrives.

    The version is the time in ``updated`` (none is oldest), then arrival, file and line.
    A version older than a stored one may be written too; reading drops it, so no order
    of arrival, batch limit or restart changes the result."""
    works = extract.parse_works(lines.withColumn("text", F.col("value")), keep=["landed_at", "file_path", "line_no", "text"])
    dated = extract.fence(works.withColumn("updated", updated_seconds(F.col("v"))).select(
        "doi", "updated", "landed_at", "file_path", "line_no", F.col("text").alias("value")), "doi").where(
        F.col("doi").isNotNull())

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_newest(batch), paths.sink, batch_id)

    writer = dated.writeStream.foreachBatch(emit).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def current_relationships(spark: SparkSession, sink: str) -> DataFrame:
    """Relationship rows of the newest version of every work in ``sink``."""
    return extract.relationships(_newest(read_written(spark, sink, WORKS)), keep=[])


def updated_seconds(v) -> F.Column:
    """``attributes.updated`` as Unix seconds when it is a string of digits followed by 'Z'."""
    text = string_at(v, "$.attributes.updated")
    digits = F.regexp_extract(text, r"^0*([0-9]+)Z\z", 1)
    # Longer numbers lie beyond any arrival and would overflow.
    return F.when(F.length(digits) > 18, F.lit(10**18).cast("decimal(38,0)")).when(
        digits != "", F.substring(digits, 1, 18).cast("decimal(38,0)"))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_partials(lines: DataFrame) -> DataFrame:
    """Per UTC day of arrival: lines giving a DOI, late lines, lines without 'updated'."""
    # Lines without a DOI are not filtered out before grouping (a filter on a
    # parsed field would repeat the parse); they are simply not counted, and
    # days with no counted line are dropped after the grouping.
    works = extract.parse_works(lines, keep=["landed_at"])
    has_doi = F.col("doi").isNotNull()
    upd = updated_seconds(F.col("v"))
    landed = F.unix_micros("landed_at").cast("decimal(38,0)")
    late = has_doi & upd.isNotNull() & (landed - upd * 1_000_000 > LATE_AFTER_SECONDS * 1_000_000)
    return (works.select(utc_day(F.col("landed_at")).alias("day"), has_doi.alias("counted"),
                         late.alias("late"), (has_doi & upd.isNull()).alias("no_upd"))
            .groupBy("day")
            .agg(F.count(F.when(F.col("counted"), 1)).alias("lines"),
                 F.count(F.when(F.col("late"), 1)).alias("late_lines"),
                 F.count(F.when(F.col("no_upd"), 1)).alias("no_updated"))
            .where(F.col("lines") > 0))


def stream_daily_ingest(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Write per-batch daily partial counts; ``daily_totals`` sums them."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(daily_partials(batch), paths.sink, batch_id)

    writer = lines.writeStream.foreachBatch(emit).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


DAYS = "day date, lines bigint, late_lines bigint, no_updated bigint, batch_id bigint"


def daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    return (read_written(spark, sink, DAYS).groupBy("day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "late_lines", "no_updated")])
            .where(F.col("lines") > 0))
