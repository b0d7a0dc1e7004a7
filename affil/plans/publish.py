"""Publishing: statistics of the outputs, typed Parquet shards, and the row-count check."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.functions.text import size_human
from affil.operators import reconcile, stats
from affil.plans import reconcile as reconcile_queries
from affil.plans.common import current_matches, names, relationships, table
from affil.plans.extract import unique_affiliations
from affil.session import configure, new_job_dir, read_if_present
from affil.sources.tables import table_path

SHARD_BYTES = 1 << 30

# The eight published datasets, in publishing order.
DATASETS = [
    "doi_author_affiliations", "enriched_records", "ror_matches", "ror_matches_failed",
    "unique_affiliations", "existing_assignments", "existing_assignments_aggregated",
    "disagreements",
]


# ---------------------------------------------------------------- statistics

def match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match lines over distinct work affiliation strings, and distinct matched ids."""
    return stats.match_rate(table(spark, base_dir, "matched_lines"),
                            unique_affiliations(spark, base_dir))


def top_organisations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 organisation ids on the most match lines."""
    return stats.top_organisations(table(spark, base_dir, "matched_lines"))


def error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most frequent failure labels."""
    return stats.error_distribution(table(spark, base_dir, "failed_lines"))


def existing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct fingerprints with source assignments and total assignment rows."""
    return stats.existing_stats(reconcile_queries.existing_aggregated(spark, base_dir))


def audit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of match lines with source assignments; agreement and disagreement rates."""
    agg = reconcile_queries.existing_aggregated(spark, base_dir)
    dis = reconcile.disagreements(
        reconcile.user_disagreements(agg),
        reconcile.match_disagreements(agg, current_matches(spark, base_dir), names(spark, base_dir)))
    return stats.audit_rates(table(spark, base_dir, "matched_lines"), agg, dis)


def disagreements_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of disagreements of each type present."""
    return stats.disagreements_by_type(reconcile_queries.disagreements(spark, base_dir))


def disagreement_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most frequent (existing id, matched id) pairs among match disagreements."""
    return stats.disagreement_patterns(reconcile_queries.match_disagreements(spark, base_dir))


# ---------------------------------------------------------------- publishing

def stored_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(dataset, size_bytes, files) of stored datasets, from the file listing only.

    The ``binaryFile`` source with its content column left out lists files
    and their lengths without reading them (no schema inference, no data
    decoded); all datasets are measured in one job.
    """
    parts = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.lit(name).alias("dataset"), F.col("length")) for name, path in paths.items()]
    listed = spark.createDataFrame([], "dataset string, length bigint")
    for part in parts:
        listed = listed.unionByName(part)
    return listed.groupBy("dataset").agg(F.sum("length").cast("bigint").alias("size_bytes"),
                                         F.count(F.lit(1)).alias("files"))


def shard_count(size_bytes: int) -> int:
    """Shards for a dataset: one per started GiB when it is over 1 GiB, else one."""
    if size_bytes > SHARD_BYTES:
        return size_bytes // SHARD_BYTES + 1
    return 1


@dataclass
class Published:
    dataset: str
    source: DataFrame
    path: str
    shards: int


@dataclass
class Source:
    frame: DataFrame
    # None where nothing is stored, as for a stage that had no rows to write.
    stored_at: str | None


def _stage(spark: SparkSession, path: str, schema: str) -> Source:
    stored = read_if_present(spark, path)
    if stored is None:
        return Source(spark.createDataFrame([], schema), None)
    return Source(stored.select(*spark.createDataFrame([], schema).columns), path)


def _run_lines(spark: SparkSession, base_dir: str, name: str, value: str) -> Source | None:
    """Match or failure lines with their fingerprint; None when the table does not exist."""
    path = table_path(base_dir, name)
    lines = read_if_present(spark, path)
    if lines is None:
        return None
    return Source(lines.select("affiliation", fingerprint(F.col("affiliation")).alias("affiliation_hash"), value), path)


def _sources(spark: SparkSession, base_dir: str, stage_dir: str) -> dict[str, Source]:
    """The datasets to publish, each read from a stored stage output.

    A dataset whose source table does not exist is left out with a warning."""
    from affil.plans.jobs import reconcile_job
    # Stages are kept as Parquet: their size is about that of the datasets, and nothing is parsed again.
    out = reconcile_job(spark, base_dir, stage_dir, fmt="parquet")
    found = {
        "doi_author_affiliations": _stage(
            spark, f"{stage_dir}/extract/extracted/table=relationships",
            "doi string, author_idx bigint, author_name string, affiliation_idx bigint, affiliation string, "
            "affiliation_hash string, existing_ror_id string"),
        "enriched_records": Source(out.read(spark, "enriched_works"), out.enriched_works),
        "ror_matches": _run_lines(spark, base_dir, "matched_lines", "ror_id"),
        "ror_matches_failed": _run_lines(spark, base_dir, "failed_lines", "error"),
        "unique_affiliations": _stage(spark, f"{stage_dir}/extract/unique_affiliations", "affiliation string"),
        "existing_assignments": Source(out.read(spark, "existing_assignments"), out.existing_assignments),
        "existing_assignments_aggregated": Source(out.read(spark, "existing_aggregated"), out.existing_aggregated),
        "disagreements": Source(out.read(spark, "disagreements"), out.disagreements),
    }
    for name in [n for n, source in found.items() if source is None]:
        warnings.warn(f"{name} is not published: its source table does not exist")
        del found[name]
    return found


def publish_datasets(spark: SparkSession, sources: dict[str, Source], out_dir: str,
                     datasets: list[str] | None = None) -> list[Published]:
    """Write every dataset as typed, snappy-compressed Parquet.

    Every dataset over 1 GiB of stored source data is split into shards of
    about 1 GiB with ``coalesce`` (no shuffle: each shard task reads its
    share of the stored source), so no task writes more than about a shard
    whichever dataset grows; smaller ones are one file.  The sizes come from
    the file listing only.
    """
    from affil.plans.jobs import run_concurrently
    chosen = [d for d in DATASETS if d in sources and (datasets is None or d in datasets)]
    unknown = set(datasets or []) - set(DATASETS)
    if unknown:
        raise ValueError(f"unknown datasets: {sorted(unknown)}")
    # One row per dataset: the sizes, not the data, come to the driver.
    sizes = {r["dataset"]: r["size_bytes"] for r in
             stored_sizes(spark, {name: sources[name].stored_at for name in chosen
                                  if sources[name].stored_at}).collect()}
    done = [Published(name, sources[name].frame, f"{out_dir}/{name}",
                      shard_count(int(sizes.get(name) or 0)))
            for name in chosen]

    def writer(p: Published):
        return lambda: p.source.coalesce(p.shards).write.option("compression", "snappy").parquet(p.path)

    run_concurrently(writer(p) for p in done)
    return done


def run_publish(spark: SparkSession, base_dir: str, out_dir: str,
                datasets: list[str] | None = None) -> list[Published]:
    """Run extract and reconcile into ``out_dir``/stages, then publish the chosen
    datasets (all eight by default) into ``out_dir``/parquet."""
    configure(spark)
    sources = _sources(spark, base_dir, f"{out_dir}/stages")
    return publish_datasets(spark, sources, f"{out_dir}/parquet", datasets)


def stored_datasets(spark: SparkSession, published: list[Published]) -> DataFrame:
    """Per published dataset: stored files, their bytes and their rows.

    Files and bytes come from the file listing, so those without rows count too; rows
    come from the Parquet footers.
    """
    sizes = stored_sizes(spark, {p.dataset: p.path for p in published})
    rows = spark.createDataFrame([], "dataset string")
    for p in published:
        rows = rows.unionByName(spark.read.parquet(p.path).select(F.lit(p.dataset).alias("dataset")))
    counts = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("records"))
    return sizes.join(counts, "dataset", "left").select(
        "dataset", "files", F.coalesce("records", F.lit(0)).alias("records"), "size_bytes")


def inventory(spark: SparkSession, published: list[Published]) -> DataFrame:
    """Rows and stored bytes per published dataset, plus a 'total' row (a rollup)."""
    rolled = stored_datasets(spark, published).rollup("dataset").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "size_bytes")])
    return rolled.select(F.coalesce("dataset", F.lit("total")).alias("dataset"), "records", "size_bytes",
                         size_human(F.col("size_bytes")).alias("size_human"))


def columns_report(spark: SparkSession, published: list[Published]) -> DataFrame:
    """Every column of the published datasets as read back: its type, the dataset's rows,
    and the rows where it is not null.  One aggregation per dataset counts all its columns."""
    report = None
    for p in published:
        stored = spark.read.parquet(p.path)
        counts = stored.agg(F.count(F.lit(1)).alias("records"), *[
            F.count(F.col(f.name)).alias(f"filled_{i}") for i, f in enumerate(stored.schema)])
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col("records"), F.col(f"filled_{i}").alias("filled"))
                            for i, f in enumerate(stored.schema)])
        part = counts.select(F.lit(p.dataset).alias("dataset"), F.inline(columns))
        report = part if report is None else report.unionByName(part)
    return report


def published_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the eight datasets and describe every column as read back."""
    return columns_report(spark, run_publish(spark, base_dir, new_job_dir(spark, "publish")))


def verification(spark: SparkSession, published: list[Published]) -> DataFrame:
    """Per dataset: source rows, rows read back from the published table, and whether they agree."""
    parts = []
    for p in published:
        expected = p.source.agg(F.count(F.lit(1)).alias("expected"))
        actual = spark.read.parquet(p.path).agg(F.count(F.lit(1)).alias("actual"))
        parts.append(expected.select(F.lit(p.dataset).alias("dataset"), "expected",
                                     actual.scalar().alias("actual")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("expected") == F.col("actual"))


def dataset_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the eight datasets and report their rows and stored size, plus a total."""
    return inventory(spark, run_publish(spark, base_dir, new_job_dir(spark, "publish")))


def verify_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the eight datasets, read each back and compare its row count with the source."""
    return verification(spark, run_publish(spark, base_dir, new_job_dir(spark, "publish")))


def publish_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the eight datasets as typed Parquet; one row per dataset with its shards."""
    published = run_publish(spark, base_dir, new_job_dir(spark, "publish"))
    written = spark.createDataFrame([(p.dataset, p.path, p.shards) for p in published],
                                    "dataset string, path string, shards int")
    return written.join(stored_datasets(spark, published), "dataset").select(
        "dataset", "path", "shards", "files", "records", "size_bytes")


def statistics_document(spark: SparkSession, base_dir: str, published: list[Published]) -> DataFrame:
    """All statistics of the publishing step in one record (nested lists for the top-k parts)."""
    matched = table(spark, base_dir, "matched_lines")
    failed = table(spark, base_dir, "failed_lines")
    by_name = {p.dataset: spark.read.parquet(p.path) for p in published}
    agg = by_name["existing_assignments_aggregated"]
    dis = by_name["disagreements"]
    inv = inventory(spark, published)
    parts = {
        "datasets": inv.agg(F.collect_list(F.struct(*inv.columns)).alias("v")),
        "matches": stats.match_rate(matched, by_name["unique_affiliations"]).agg(
            F.first(F.struct("*")).alias("v")),
        "top_organisations": stats.top_organisations(matched).agg(
            F.array_sort(F.collect_list(F.struct("*"))).alias("v")),
        "top_errors": stats.error_distribution(failed).agg(
            F.array_sort(F.collect_list(F.struct("*"))).alias("v")),
        "existing": stats.existing_stats(agg).agg(F.first(F.struct("*")).alias("v")),
        "audit": stats.audit_rates(matched, agg, dis).agg(F.first(F.struct("*")).alias("v")),
        "disagreements_by_type": stats.disagreements_by_type(dis).agg(
            F.array_sort(F.collect_list(F.struct("*"))).alias("v")),
        "disagreement_patterns": stats.disagreement_patterns(
            dis.where(F.col("type") == "match")).agg(
            F.array_sort(F.collect_list(F.struct("*"))).alias("v")),
    }
    first_name, first = next(iter(parts.items()))
    row = first.select(F.col("v").alias(first_name))
    cols = [F.col(first_name)]
    for name, part in list(parts.items())[1:]:
        cols.append(part.scalar().alias(name))
    return row.select(*cols)


def publish_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the datasets, then write the statistics document as one JSON record."""
    out_dir = new_job_dir(spark, "publish")
    published = run_publish(spark, base_dir, out_dir)
    doc = statistics_document(spark, base_dir, published)
    doc.coalesce(1).write.json(f"{out_dir}/statistics")
    return spark.read.schema(doc.schema).json(f"{out_dir}/statistics")


# The query stated in plain SQL, over the tables registered under their names.
TOP_ORGANISATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, ror_id) AS INTEGER) AS rank, ror_id, count
FROM (SELECT ror_id, count(*) AS count FROM matched_lines WHERE ror_id IS NOT NULL GROUP BY ror_id)
ORDER BY count DESC, ror_id LIMIT 20
"""

ERROR_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT CASE WHEN error IS NULL OR error = '' THEN 'unknown'
              WHEN length(error) > 100 THEN left(error, 100) || '...' ELSE error END AS label
  FROM failed_lines)
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank, label, count
FROM (SELECT label, count(*) AS count FROM l GROUP BY label)
ORDER BY count DESC, label LIMIT 10
"""
