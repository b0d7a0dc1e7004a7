"""The current match of every affiliation string, kept between lookup runs.

The table is a folder:

* ``data``: one subfolder for each merge, with the parts that it rewrote.  A string's hash
  decides its part;
* ``versions``: one Parquet file for each merge, which names the subfolder of every part.

A merge reads and rewrites only the parts in which one of its lines wins.  It ends by adding its
file to ``versions``, a single rename; until then readers, and later merges after a stop, see the version
before.  One merge may run at a time.  Subfolders that no version in use names can be removed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.operators.matches import upsert_matches
from affil.session import new_job_dir, read_if_present

ROW = "affiliation string, affiliation_hash string, ror_id string, run_id int, line_no bigint"
VERSION = "version bigint, parts int, places string, batches array<string>"


@dataclass
class Merged:
    """What the lines of one merge did: strings new to the table, given another id, or
    given their id again; and lines without a string or id."""
    inserted: int
    changed: int
    confirmed: int
    malformed: int


class MatchTable:
    """The table in the folder ``root``, which the first merge makes with ``parts`` parts."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        self.version, self.places = 0, {}
        self.refresh()

    def refresh(self) -> None:
        """Switch to the latest version."""
        versions = read_if_present(self.spark, f"{self.root}/versions")
        latest = versions and versions.orderBy(F.desc("version")).select("version", "parts", "places").first()
        if latest:
            self.version, self.parts = latest.version, latest.parts
            self.places = {int(part): folder for part, folder in json.loads(latest.places).items()}

    def merged_batches(self) -> DataFrame:
        """``batch``: the labels of all merges so far."""
        versions = read_if_present(self.spark, f"{self.root}/versions")
        if versions is None:
            return self.spark.createDataFrame([], "batch string")
        return versions.select(F.explode("batches").alias("batch"))

    def current(self, parts: set[int] | None = None) -> DataFrame:
        """One row per string: its fingerprint, organisation id, and the run and line that gave it.
        With ``parts``, only the files of those are read."""
        paths = [f"{self.root}/data/{folder}/part={part}" for part, folder in sorted(self.places.items())
                 if parts is None or part in parts]
        return self.spark.read.schema(ROW).parquet(*paths) if paths else self.spark.createDataFrame([], ROW)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("affiliation"), F.lit(self.parts)).cast("int").alias("part")

    def merge(self, lines: DataFrame, batches: list[str] = ()) -> Merged:
        """Merge match lines (``affiliation``, ``ror_id``, ``run_id``, ``line_no``); per string the last
        line by run and line wins, whatever the order of merges.

        Merging lines again changes nothing.  ``batches`` labels the merge, even one that changes nothing.
        """
        job = new_job_dir(self.spark, "match-merge")
        order = F.struct("run_id", "line_no")
        good = F.col("affiliation").isNotNull() & F.col("ror_id").isNotNull()
        (lines.groupBy("affiliation").agg(F.max_by(F.struct("ror_id", "run_id", "line_no"), F.when(good, order)).alias("m"),
                                          F.count_if(~good).alias("malformed"))
         .select("affiliation", "m.*", "malformed", self._part()).write.parquet(f"{job}/lines"))
        new = self.spark.read.parquet(f"{job}/lines")
        # At most one row for each part of the table, and one for lines without a string.
        by_part = new.groupBy("part").agg(F.sum("malformed").alias("malformed"), F.count("ror_id").alias("strings")).collect()
        malformed, touched = sum(r.malformed for r in by_part), {r.part for r in by_part if r.strings}
        new = new.where("ror_id IS NOT NULL").drop("malformed")
        old = self.current(touched).select("affiliation", F.col("ror_id").alias("_id"),
                                           F.struct("run_id", "line_no").alias("_order"))
        effect = (F.when(F.col("_id").isNull(), "inserted").when(F.col("_id") != F.col("ror_id"), "changed")
                  .otherwise("confirmed"))
        (new.join(old, "affiliation", "left").where(F.col("_id").isNull() | (order > F.col("_order")))
         .select("affiliation", fingerprint(F.col("affiliation")).alias("affiliation_hash"), "ror_id", "run_id", "line_no",
                 "part", effect.alias("effect")).write.parquet(f"{job}/winners"))
        winners = self.spark.read.parquet(f"{job}/winners")
        found = winners.groupBy("part", "effect").count().collect()
        if found:
            self._rewrite(winners, {r.part for r in found}, batches)
        elif batches:
            self._publish(self.places, batches)
        total = {kind: sum(r["count"] for r in found if r.effect == kind) for kind in ("inserted", "changed", "confirmed")}
        return Merged(**total, malformed=malformed)

    def _rewrite(self, winners: DataFrame, parts: set[int], batches: list[str]) -> None:
        folder = uuid.uuid4().hex
        merged = upsert_matches(self.current(parts), winners)
        # Ranges of strings: a part of any size is written by as many tasks as it needs.
        (merged.withColumn("part", self._part()).repartitionByRange("part", "affiliation").write.partitionBy("part")
         .parquet(f"{self.root}/data/{folder}"))
        self._publish({**self.places, **dict.fromkeys(parts, folder)}, batches)

    def _publish(self, places: dict[int, str], batches: list[str]) -> None:
        row = (self.version + 1, self.parts, json.dumps(places), list(batches))
        self.spark.createDataFrame([row], VERSION).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self.version, self.places = self.version + 1, places
