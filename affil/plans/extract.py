"""Queries over the extracted relationship rows and the delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.operators import extract
from affil.plans.common import relationships, table
from affil.session import broadcast_within_limit, new_job_dir


def extract_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per author-affiliation pair with fingerprint and any existing id."""
    return relationships(spark, base_dir).select(*extract.RELATIONSHIP_COLUMNS)


def unique_strings(rel: DataFrame) -> DataFrame:
    """Distinct affiliation strings (byte equality) with their fingerprint.

    The fingerprint runs after the distinct, once per string.
    """
    return (rel.select("affiliation").distinct()
            .select("affiliation", fingerprint(F.col("affiliation")).alias("affiliation_hash")))


def unique_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct affiliation strings of the relationships, each with its fingerprint."""
    return unique_strings(relationships(spark, base_dir, with_hash=False))


def affiliation_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct string: fingerprint, UTF-8 byte length, and whether another string shares the hash."""
    uniq = unique_affiliations(spark, base_dir)
    sharing = F.count(F.lit(1)).over(Window.partitionBy("affiliation_hash"))
    return uniq.select("affiliation", "affiliation_hash",
                       F.octet_length("affiliation").cast("bigint").alias("n_bytes"),
                       (sharing > 1).alias("shared"))


def line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines that give no work with a DOI, with the reason."""
    lines = table(spark, base_dir, "work_lines")
    return (extract.classify_lines(lines, keep=["file_path", "line_no"])
            .where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "reason"))


def source_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines, works with a DOI, relationship rows and rows with an existing id.

    Each line is parsed once and stays one row: its relationship counts are
    computed from the parsed value, then summed per file (partial
    aggregation before the shuffle).
    """
    lines = table(spark, base_dir, "work_lines")
    works = extract.parse_works(lines, keep=["file_path"])
    per_line = extract.line_relationship_counts(works, keep=["file_path"])
    return (per_line.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("doi").alias("works"),
                 F.sum("relationships").cast("bigint").alias("relationships"),
                 F.sum("with_existing_id").cast("bigint").alias("with_existing_id")))


def _kept_elements(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    lines = table(spark, base_dir, "work_lines")
    keep = keep or []
    return extract.affiliation_elements(extract.parse_works(lines, keep=keep), keep=keep)


def identifier_scheme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept affiliation objects by identifier scheme as written, and how many give an existing id."""
    from affil.functions.json_fields import string_at
    el = _kept_elements(spark, base_dir).where(F.col("affiliation") != "")
    objects = el.where(F.schema_of_variant("aff").startswith("OBJECT")).select(
        string_at(F.col("aff"), "$.affiliationIdentifierScheme").alias("scheme"),
        extract.existing_id(F.col("aff")).alias("e"))
    return (objects.groupBy("scheme")
            .agg(F.count(F.lit(1)).alias("objects"), F.count("e").alias("existing")))


def affiliation_shape_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affiliation array elements of read creators by JSON shape, and how many give a row."""
    el = _kept_elements(spark, base_dir)
    return (el.select(extract.element_shape(F.col("aff")).alias("shape"),
                      (F.coalesce(F.col("affiliation"), F.lit("")) != "").alias("kept"))
            .groupBy("shape")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.count(F.when(F.col("kept"), 1)).alias("kept")))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts that give a DOI and were delivered two or more times.

    Copies of a line seldom share a task, so grouping on the raw text would
    shuffle the text of every line.  Instead the lines are first grouped by a
    digest of their text (a few bytes per line); the digests seen twice or
    more are written to the job folder and counted.  Only lines with such a
    digest (broadcast when the counted set fits the broadcast limit) are then
    grouped on their exact text, so two texts sharing a digest by chance stay
    apart.  The DOI is a function of the text: one parse per repeated text
    decides whether it counts.
    """
    lines = table(spark, base_dir, "work_lines").select("value", "landed_at")
    stored = f"{new_job_dir(spark, 'repeated-digests')}/digests"
    extract.repeated_digests(lines).write.parquet(stored)
    digests = spark.read.parquet(stored)
    digests = broadcast_within_limit(digests, digests.count() * extract.DIGEST_ROW_BYTES)
    candidates = extract.with_digest(lines).join(digests, extract.DIGEST_COLUMNS, "left_semi")
    repeated = (candidates.groupBy("value")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("landed_at").alias("first_landed_at"),
                     F.max("landed_at").alias("last_landed_at"))
                .where(F.col("copies") >= 2))
    with_doi = extract.parse_works(repeated, keep=["value", "copies", "first_landed_at",
                                                   "last_landed_at"])
    return extract.fence(with_doi, "doi").where(F.col("doi").isNotNull()).select(
        "doi", "value", "copies", "first_landed_at", "last_landed_at")


def top_affiliations(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k affiliation strings with the most rows (ties by string), with works and existing-id rows."""
    rel = relationships(spark, base_dir, with_hash=False)
    per = (rel.groupBy("affiliation")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.countDistinct("doi").alias("works"),
                F.count("existing_ror_id").alias("with_existing_id")))
    top = per.orderBy(F.desc("rows"), F.asc("affiliation")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("affiliation")))
    return top.select(rank.cast("int").alias("rank"), "affiliation", "rows", "works",
                      "with_existing_id")


def approx_distinct_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct strings per client (HyperLogLog++, 1% target error) and exact row count."""
    rel = relationships(spark, base_dir, keep=["client_id"], with_hash=False)
    return (rel.groupBy("client_id")
            .agg(F.approx_count_distinct("affiliation", rsd=0.01).alias("distinct_affiliations"),
                 F.count(F.lit(1)).alias("relationships")))


def approx_top_affiliations(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy hitters: strings holding at least ``share`` of all rows, with estimated counts.

    A mergeable frequent-items summary (see ``affil.operators.sketches``)
    is built per task and merged, so only a bounded number of candidate rows
    is shuffled however many distinct strings there are.
    """
    from affil.operators.sketches import heavy_hitters
    rel = relationships(spark, base_dir, with_hash=False)
    return heavy_hitters(rel.select("affiliation"), "affiliation", share=share,
                         error=share / 2).select("affiliation", F.col("est_count").alias("est_rows"))


def coverage_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: works, relationships, existing-id rows, rows a current match would enrich.

    Lines are parsed and unnested once (lines without rows kept).  One
    grouping-sets aggregation counts both (client, doi) and (client, string,
    has-id) groups; both results are read from its one shuffle.  The join
    with the current matches then sees one row per client and string instead
    of one per relationship row, so a hot string or client is reduced before
    it.
    """
    from affil.plans.common import current_matches
    lines = table(spark, base_dir, "work_lines")
    works = extract.parse_works(lines, keep=["client_id"])
    el = extract.affiliation_elements(works, keep=["client_id"], keep_lines=True)
    row = F.coalesce(F.col("affiliation") != "", F.lit(False))
    keyed = el.select("client_id", "doi", F.when(row, F.col("affiliation")).alias("affiliation"),
                      F.when(row, extract.existing_id(F.col("aff")).isNotNull()).alias("has_id"))
    counted = extract.fence_rows(
        keyed.groupingSets([["client_id", "doi"], ["client_id", "affiliation", "has_id"]],
                           "client_id", "doi", "affiliation", "has_id")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping("doi").alias("_per_string")))
    per_client_works = (counted.where(F.col("_per_string") == 0).groupBy("client_id")
                        .agg(F.count("doi").alias("works")))
    per_string = counted.where((F.col("_per_string") == 1) & F.col("affiliation").isNotNull())
    m = current_matches(spark, base_dir, with_hash=False).select(
        "affiliation", F.lit(True).alias("_has"))
    tagged = per_string.join(m, "affiliation", "left")
    per_client = (tagged.groupBy("client_id")
                  .agg(F.sum("n").alias("relationships"),
                       F.sum(F.when(F.col("has_id"), F.col("n"))).alias("existing"),
                       F.sum(F.when(~F.col("has_id") & F.col("_has"), F.col("n"))).alias("matchable")))
    out = per_client_works.join(per_client, "client_id", "left").select(
        "client_id", F.col("works").cast("bigint").alias("works"),
        F.coalesce("relationships", F.lit(0)).cast("bigint").alias("relationships"),
        F.coalesce("existing", F.lit(0)).cast("bigint").alias("existing"),
        F.coalesce("matchable", F.lit(0)).cast("bigint").alias("matchable"))
    return out.withColumn("match_share", F.when(F.col("relationships") > 0,
                                                F.col("matchable") / F.col("relationships")))
