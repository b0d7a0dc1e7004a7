"""The three batch stages as jobs that write their outputs.

extract    work lines -> relationship table + distinct affiliation table
lookup     pending strings -> committed matches and failures (resumable)
reconcile  relationships + matches + registry -> enriched works, existing
           assignments, aggregated assignments, disagreements

Every job writes through Spark's commit protocol, so an output folder holds
either a whole job's files or none of them; a stopped job is re-run, and the
lookup job skips what earlier commits already hold.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affil import schemas
from affil.functions import http
from affil.operators import extract, lookup, matches, reconcile
from affil.operators.fetch import ATTEMPT_ROW, fetch_attempts, http_get
from affil.operators.registry import display_names, unusable_records
from affil.plans.common import current_matches, names, table
from affil.session import configure, has_files, new_job_dir, read_if_present
from affil.sources.files import read_work_files, work_files
from affil.sources.match_table import MatchTable


def run_concurrently(actions) -> list:
    """Run independent Spark actions (writes) as concurrent jobs and wait for all.

    Each action is a function without arguments; the cluster schedules the
    tasks of all of them together instead of one job after the other.
    Failures are raised after every action has finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


# ---------------------------------------------------------------- extract

@dataclass
class ExtractOutput:
    """Folders that an extraction wrote.

    ``relationships`` is split by ``has_id``, whether the source gives an organisation id, so that jobs that need
    one kind of rows read only that.  ``quarantined`` has the lines that give no work, with their reason."""
    relationships: str
    quarantined: str
    unique_affiliations: str


def run_extract(spark: SparkSession, lines: DataFrame, out_dir: str,
                fmt: str = "parquet") -> ExtractOutput | None:
    """Write the relationship rows and the quarantined lines in one pass, then the distinct affiliation table.

    ``lines`` needs ``value`` and may carry file_path, line_no.  Returns None
    and writes nothing when there are no lines.  The distinct table is read
    back from the written relationships, so the JSON is parsed only once.
    ``fmt`` is ``parquet`` or ``json`` (JSON lines; a null existing id is
    left out of its line).
    """
    configure(spark)
    return None if lines.isEmpty() else _extract(spark, lines, out_dir, fmt)


def _extract(spark: SparkSession, lines: DataFrame, out_dir: str, fmt: str) -> ExtractOutput:
    rows = extract.extracted_rows(lines, keep=[c for c in ("file_path", "line_no") if c in lines.columns])
    rows.write.format(fmt).partitionBy("table", "has_id").save(f"{out_dir}/extracted")
    out = ExtractOutput(f"{out_dir}/extracted/table={extract.RELATIONSHIPS}",
                        f"{out_dir}/extracted/table={extract.QUARANTINED}", f"{out_dir}/unique_affiliations")
    (read_relationships(spark, out, fmt).groupBy("affiliation").agg(F.min("affiliation_hash").alias("affiliation_hash"))
     .write.format(fmt).save(out.unique_affiliations))
    return out


def read_relationships(spark: SparkSession, out: ExtractOutput | None, fmt: str = "parquet") -> DataFrame:
    """The relationship rows of an extraction with their file and line and ``has_id``; none without one."""
    schema = StructType([*schemas.RELATIONSHIP.fields, *schemas.LINE_PLACE.fields])
    if out is None or not has_files(spark, out.relationships):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(out.relationships)


def run_extract_files(spark: SparkSession, input_dir: str, out_dir: str,
                      pattern: str = "*.jsonl.gz", skip_damaged: bool = False) -> ExtractOutput | None:
    """Extract from delivered gzip JSON-lines files (``pattern``) at any depth under ``input_dir``.

    A damaged file fails the job.  With ``skip_damaged`` the job goes on: ``out_dir``/damaged_files lists such files
    with their errors, and the relationships come from the others.  Each file is unpacked once."""
    configure(spark)
    if work_files(spark, input_dir, pattern).isEmpty():
        return None
    out = _extract(spark, read_work_files(spark, input_dir, pattern, list_damaged=skip_damaged), out_dir, "parquet")
    if skip_damaged:
        _leave_out_damaged(spark, out, out_dir)
    return out


def _leave_out_damaged(spark: SparkSession, out: ExtractOutput, out_dir: str) -> None:
    """List damaged files; if there are any, write the relationships again without the rows read before the damage."""
    quarantined = (spark.read.parquet(out.quarantined) if has_files(spark, out.quarantined)
                   else spark.createDataFrame([], "file_path string, error string"))
    quarantined.where(F.col("error").isNotNull()).select("file_path", "error").write.parquet(f"{out_dir}/damaged_files")
    damaged = spark.read.parquet(f"{out_dir}/damaged_files")
    if damaged.isEmpty():
        return
    rows = read_relationships(spark, out).join(damaged.select("file_path"), "file_path", "left_anti")
    out.relationships, out.unique_affiliations = f"{out_dir}/relationships", f"{out_dir}/affiliations"
    rows.write.partitionBy("has_id").parquet(out.relationships)
    (read_relationships(spark, out).groupBy("affiliation").agg(F.min("affiliation_hash").alias("affiliation_hash"))
     .write.parquet(out.unique_affiliations))


# ---------------------------------------------------------------- lookup

RESULT = ("affiliation string, affiliation_hash string, ror_id string, error string, run_id int, line_no bigint, "
          "outcome string, batch string")


@dataclass
class LookupOutput:
    """What lookups into one folder have decided: ``results`` holds a line per decided string, and
    ``match_table`` the current match of every matched one (see ``MatchTable``)."""
    spark: SparkSession
    out_dir: str
    wrote: bool = False

    @property
    def results(self) -> str:
        return f"{self.out_dir}/results"

    def committed(self) -> DataFrame:
        """All lines written so far."""
        rows = read_if_present(self.spark, self.results)
        # Partition values are typed by their look; the schema keeps them strings.
        return self.spark.createDataFrame([], RESULT) if rows is None else (
            self.spark.read.schema(RESULT).parquet(self.results))

    def matches(self) -> DataFrame:
        return self.committed().where(F.col("ror_id").isNotNull()).select(
            "affiliation", "affiliation_hash", "ror_id")

    def failures(self) -> DataFrame:
        return self.committed().where(F.col("ror_id").isNull()).select(
            "affiliation", "affiliation_hash", "error")

    def match_table(self) -> MatchTable:
        return MatchTable(self.spark, f"{self.out_dir}/matches")

    def update_match_table(self) -> MatchTable:
        """Merge the matches of all calls that are not merged yet, also those of a call that was stopped."""
        kept, committed = self.match_table(), self.committed()
        calls = committed.select("batch").distinct().join(kept.merged_batches(), "batch", "left_anti")
        # One label for each call since the last merge.
        new = [r.batch for r in calls.collect()]
        if new:
            kept.merge(committed.where(F.col("batch").isin(new)), new)
        return kept


def _commit_results(out: LookupOutput, rows: DataFrame, batch: str) -> None:
    """Append decided rows to the results, split by call and outcome; write nothing when there are none.

    The rows are kept for the emptiness check and the write, so the
    resolution behind them runs once (lost blocks are recomputed).
    """
    kept = rows.select("affiliation", "affiliation_hash", "ror_id", "error", F.col("run_id").cast("int").alias("run_id"),
                       F.monotonically_increasing_id().alias("line_no"), "outcome",
                       F.lit(batch).alias("batch")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not kept.isEmpty():
            kept.write.mode("append").partitionBy("batch", "outcome").parquet(out.results)
            out.wrote = True
    finally:
        kept.unpersist()


def run_lookup(spark: SparkSession, base_dir: str, out_dir: str, fallback: bool = False) -> LookupOutput:
    """Resolve pending strings from the logged responses and append the decided ones.

    Pending = distinct work strings whose fingerprint is in no committed
    match or failure line, nor in an earlier commit of this job (failures
    count as processed).  Matches and failures are appended in one write,
    split into ``outcome=matched`` / ``outcome=failed`` folders, so they
    commit together; a restart redoes only what no commit holds.  Nothing is
    written when nothing is pending.  The new matches then go into the match table.
    """
    from affil.plans.extract import unique_strings
    from affil.plans.common import relationships
    configure(spark)
    out = LookupOutput(spark, out_dir)
    processed = matches.processed_fingerprints(table(spark, base_dir, "matched_lines"),
                                               table(spark, base_dir, "failed_lines"))
    processed = processed.unionByName(out.committed().select("affiliation_hash"))
    uniq = unique_strings(relationships(spark, base_dir, with_hash=False))
    pending = matches.pending(uniq, processed)
    decided = (lookup.resolve(lookup.attempt_outcomes(table(spark, base_dir, "lookup_attempts")),
                              fallback=fallback)
               .where(F.col("status").isin("matched", "failed"))
               .select("affiliation", "run_id", F.col("status").alias("outcome"), "ror_id", "error"))
    _commit_results(out, pending.join(decided, "affiliation"), uuid.uuid4().hex)
    out.update_match_table()
    return out


# ---------------------------------------------------------------- reconcile

ASSIGNMENT = "doi string, author_idx bigint, author_name string, affiliation string, ror_id string, ror_name string"
AGGREGATED = "affiliation string, affiliation_hash string, ror_id string, ror_name string, count bigint"


@dataclass
class ReconcileOutput:
    """Folders of the four reconcile outputs, written as ``fmt``."""
    enriched_works: str
    existing_assignments: str
    existing_aggregated: str
    disagreements: str
    fmt: str = "json"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = {"enriched_works": schemas.ENRICHED_WORK, "existing_assignments": ASSIGNMENT,
                  "existing_aggregated": AGGREGATED, "disagreements": schemas.DISAGREEMENT}[name]
        return spark.read.schema(schema).format(self.fmt).load(getattr(self, name))


def run_reconcile(spark: SparkSession, rel: DataFrame, strings: DataFrame, current: DataFrame, org_names: DataFrame,
                  out_dir: str, fmt: str = "json") -> ReconcileOutput:
    """Write the four reconcile outputs from the stored relationship rows.

    ``rel`` is split by ``has_id`` (see ``read_relationships``): works to enrich are built from the files of rows
    without a source id, both audits from the others.  ``strings`` holds the distinct strings of all rows,
    ``current`` one match per affiliation with its fingerprint, ``org_names`` (ror_id, ror_name).
    """
    out = ReconcileOutput(f"{out_dir}/enriched_works", f"{out_dir}/existing_assignments",
                          f"{out_dir}/existing_assignments_aggregated", f"{out_dir}/disagreements", fmt)
    with_id, without_id = rel.where("has_id"), rel.where("NOT has_id")
    flat = reconcile.enriched_flat(without_id, current, keep=["file_path", "line_no"],
                                   frequent=reconcile.frequent_strings(without_id))
    run_concurrently([
        lambda: reconcile.enriched_works(flat).write.format(fmt).save(out.enriched_works),
        lambda: reconcile.existing_assignments(with_id, org_names).write.format(fmt).save(out.existing_assignments),
        lambda: reconcile.existing_aggregated(with_id, org_names, strings).write.format(fmt).save(out.existing_aggregated),
    ])
    agg = out.read(spark, "existing_aggregated")
    (reconcile.disagreements(reconcile.user_disagreements(agg),
                             reconcile.match_disagreements(agg, current, org_names))
     .write.format(fmt).save(out.disagreements))
    return out


def reconcile_counts(spark: SparkSession, out: ReconcileOutput) -> DataFrame:
    """Output counts of a reconcile run, read from what it wrote."""
    enriched, existing, dis = (out.read(spark, n) for n in ("enriched_works", "existing_assignments", "disagreements"))
    by_type = dis.agg(F.count(F.when(F.col("type") == "user", 1)).alias("user_disagreements"),
                      F.count(F.when(F.col("type") == "match", 1)).alias("match_disagreements"))
    e1 = enriched.agg(F.count(F.lit(1)).alias("enriched_works"))
    e2 = existing.agg(F.count(F.lit(1)).alias("existing_assignments"))
    # Each side is a single aggregate row; the scalar subqueries combine them.
    return by_type.select(
        e1.scalar().alias("enriched_works"), e2.scalar().alias("existing_assignments"),
        "user_disagreements", "match_disagreements")


def read_strings(spark: SparkSession, out: ExtractOutput | None) -> DataFrame:
    """The distinct affiliation strings of an extraction with their fingerprints; none without one."""
    schema = "affiliation string, affiliation_hash string"
    return (spark.createDataFrame([], schema) if out is None
            else spark.read.schema(schema).parquet(out.unique_affiliations))


def reconcile_job(spark: SparkSession, base_dir: str, out_dir: str, fmt: str = "json") -> ReconcileOutput:
    """Extract relationships from the work lines, then reconcile them with the
    current matches and the registry."""
    extracted = run_extract(spark, table(spark, base_dir, "work_lines"), f"{out_dir}/extract")
    return run_reconcile(spark, read_relationships(spark, extracted), read_strings(spark, extracted),
                         current_matches(spark, base_dir), names(spark, base_dir), f"{out_dir}/reconcile", fmt)


# ---------------------------------------------------------------- live lookup

def run_live_lookup(spark: SparkSession, pending: DataFrame, out_dir: str, run_id: int, fetch=None,
                    fallback: bool = False, base_url: str = http.DEFAULT_BASE_URL, prepare=None,
                    slice_strings: int = 1_000_000, **sending) -> LookupOutput:
    """Look up pending strings against the live service and append what is decided.

    ``pending`` holds (affiliation, affiliation_hash), one row per string; strings that an
    earlier call has decided are neither asked nor written again.  They are looked up
    in slices of about ``slice_strings``, each committed on its own, so a stopped job
    redoes one slice at most.  ``fetch`` is the transport (``fetch.http_get()`` unless
    given), ``prepare`` may add columns that it needs to the requests, and ``sending`` holds
    the limits of ``fetch.fetch_attempts``.
    """
    configure(spark)
    out, batch = LookupOutput(spark, out_dir), uuid.uuid4().hex
    # Written once, so that neither the search for decided strings nor the slices repeat the work behind them.
    job = new_job_dir(spark, "pending")
    pending.select("affiliation", "affiliation_hash").write.parquet(f"{job}/given")
    given = spark.read.parquet(f"{job}/given")
    matches.pending(given, out.committed(), given.count()).write.parquet(f"{job}/strings")
    pending = spark.read.parquet(f"{job}/strings")
    slices = -(-pending.count() // slice_strings)
    for i in range(slices):
        part = pending.where(F.pmod(F.xxhash64("affiliation"), F.lit(slices)) == i)
        decided = _ask(spark, part, f"{out_dir}/attempts", run_id, f"s{i}of{slices}", fallback, base_url,
                       prepare or (lambda requests: requests), fetch or http_get(), sending)
        _commit_results(out, decided, batch)
    out.update_match_table()
    return out


def _ask(spark: SparkSession, pending: DataFrame, log_path: str, run_id: int, label: str, fallback: bool,
         base_url: str, prepare, fetch, sending: dict) -> DataFrame:
    """Send one slice's requests round by round and return its decided strings.

    Each round sends, for every string still open, the one request that the cascade needs
    next (at most four rounds).  A round's attempts are written to the log before they
    are used, so a task that Spark runs again cannot put a request into the results twice.
    """
    def outcomes() -> DataFrame | None:
        log = read_if_present(spark, log_path)
        if log is None:
            return None
        log = log.where((F.col("run_id") == run_id) & (F.col("slice") == label))
        # One request per (string, kind) in a slice: the attempt number is the log order.
        return lookup.attempt_outcomes(log.withColumn("attempt_id", F.col("attempt").cast("bigint")), dedupe=False)

    url = F.coalesce(*[F.when(F.col("kind") == k, http.request_url(base_url, F.col("affiliation"), k))
                       for k in http.KINDS])
    for _round in http.KINDS:
        known = outcomes()
        if known is None:
            todo = pending.select("affiliation", F.lit("q_single").alias("kind"))
        else:
            todo = (pending.join(lookup.cascade_inputs(known), "affiliation", "left")
                    .select("affiliation", lookup.next_request(fallback).alias("kind")).where(F.col("kind").isNotNull()))
        if todo.isEmpty():
            break
        requests = todo.select(F.lit(run_id).cast("int").alias("run_id"), "affiliation", "kind", url.alias("url"))
        (fetch_attempts(prepare(requests), fetch, **sending).withColumn("slice", F.lit(label))
         .write.mode("append").partitionBy("run_id", "slice").parquet(log_path))
    known = outcomes()
    if known is None:
        return spark.createDataFrame([], RESULT)
    decided = lookup.resolve(known, fallback=fallback).where(F.col("status").isin("matched", "failed"))
    return pending.join(decided.withColumnRenamed("status", "outcome"), "affiliation")


def live_lookup_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every string that live lookups into ``out_dir`` decided, with the calls sent for it and
    the status of the last one (null for a transport error)."""
    kinds = F.array(*[F.lit(k) for k in http.KINDS])
    attempts = read_if_present(spark, f"{out_dir}/attempts")
    if attempts is None:
        attempts = spark.createDataFrame([], ATTEMPT_ROW)
    sent = attempts.groupBy("affiliation").agg(
        F.count(F.lit(1)).alias("calls"),
        F.max_by("status", F.struct("run_id", F.array_position(kinds, F.col("kind")), "attempt")).alias("last_status"))
    return LookupOutput(spark, out_dir).committed().join(sent, "affiliation").select(
        "affiliation", "affiliation_hash", "ror_id", "error", "calls", "last_status")


def enrich_deliveries(spark: SparkSession, lines: DataFrame, matched: DataFrame, failed: DataFrame,
                      registry: DataFrame, lookup_dir: str, out_dir: str, run_id: int, **lookup_options) -> ReconcileOutput:
    """From delivered lines to enriched works: extract, live lookup of new strings, reconcile.

    ``lookup_dir`` keeps the lookup's results and the match table from run to run, so a repeated run sends nothing
    and gives the same outputs; ``out_dir`` is new for each run.  ``matched`` and ``failed``
    hold the lines of earlier lookups, whose strings are not asked again.  Registry records without an id
    or names are written to ``out_dir``/quarantined_registry; organisations that only they describe are 'Unknown'.
    """
    extracted = run_extract(spark, lines, f"{out_dir}/extract")
    rel, strings = read_relationships(spark, extracted), read_strings(spark, extracted)
    pending = matches.pending(strings, matches.processed_fingerprints(matched, failed), strings.count())
    run_live_lookup(spark, pending, lookup_dir, run_id, **lookup_options)
    # A string in a match line was never pending, but may be matched by a later line.
    current = LookupOutput(spark, lookup_dir).match_table()
    current.merge(matched)
    unusable_records(registry).write.parquet(f"{out_dir}/quarantined_registry")
    return run_reconcile(spark, rel, strings, current.current(), display_names(registry), f"{out_dir}/reconcile")
