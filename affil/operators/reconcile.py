"""Reconcile stage: join new matches back to the relationships and audit the
organisation ids the sources already carry.

* A relationship row with an existing id goes only to the audit side; rows
  without one can be enriched by a match on their affiliation string.
* Enriched works nest the matched rows: creators by author index, their
  affiliations by affiliation index (ties by source file and line),
  duplicates kept; creators and works without a match are absent.
* Existing ids are listed, counted per (fingerprint, id), and checked for
  two kinds of disagreement: sources giving one fingerprint several ids
  ('user'), and a source id differing from the new match ('match').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint
from affil.functions.text import folded_text
from affil.operators.matches import well_formed_matches
from affil.operators.registry import with_name
from affil.operators.sketches import heavy_hitters

SCHEME = "ROR"
SCHEME_URI = "https://ror.org"


def existing_rows(rel: DataFrame) -> DataFrame:
    return rel.where(F.col("existing_ror_id").isNotNull())


def unassigned_rows(rel: DataFrame) -> DataFrame:
    return rel.where(F.col("existing_ror_id").isNull())


def existing_assignments(rel: DataFrame, names: DataFrame) -> DataFrame:
    """Every row whose source carries an id, with the id's display name ('Unknown' if none)."""
    rows = existing_rows(rel).select(
        "doi", "author_idx", "author_name", "affiliation",
        F.col("existing_ror_id").alias("ror_id"))
    return with_name(rows, "ror_id", names, "ror_name").select(
        "doi", "author_idx", "author_name", "affiliation", "ror_id", "ror_name")


def existing_aggregated(rel: DataFrame, names: DataFrame, strings: DataFrame | None = None) -> DataFrame:
    """Count of rows per (fingerprint, existing id), labelled and named.

    ``strings`` may hold the distinct strings of all rows; ``rel`` then needs only those with an id.

    Rows are first counted per (affiliation string, existing id) with
    map-side partial aggregation, so a hot string or id is reduced before
    any shuffle and the fingerprint runs once per group instead of once per
    row.  One shuffle by fingerprint then serves both the label (smallest
    string of the fingerprint, over rows with and without an id) and the
    final count per (fingerprint, id).
    """
    per_string = (rel.groupBy("affiliation", "existing_ror_id")
                  .agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("affiliation_hash", fingerprint(F.col("affiliation"))))
    if strings is not None:
        per_string = per_string.unionByName(strings.select("affiliation", "affiliation_hash"), allowMissingColumns=True)
    label = F.min("affiliation").over(Window.partitionBy("affiliation_hash"))
    labelled = per_string.withColumn("_label", label)
    counts = (labelled.where(F.col("existing_ror_id").isNotNull())
              .groupBy("affiliation_hash", "existing_ror_id")
              .agg(F.min("_label").alias("affiliation"), F.sum("_n").cast("bigint").alias("count"))
              .withColumnRenamed("existing_ror_id", "ror_id"))
    return with_name(counts, "ror_id", names, "ror_name").select(
        "affiliation", "affiliation_hash", "ror_id", "ror_name", "count")


# Tasks that the rows of one frequent string are dealt to.
DEALT_TO = 1024


def frequent_strings(rel: DataFrame, share: float = 0.001) -> DataFrame:
    """The strings that hold at least ``share`` of the rows, so at most 1/``share`` and a few below it."""
    return heavy_hitters(rel.select("affiliation"), "affiliation", share=share, error=share / 2).select("affiliation")


def enriched_flat(rel: DataFrame, current: DataFrame, keep: list[str] | None = None,
                  frequent: DataFrame | None = None) -> DataFrame:
    """Rows without a source id whose affiliation string has a current match.

    ``current`` has one row per affiliation, so the inner join keeps the row
    count of the matched side.  ``frequent`` may name the strings with a large share of the rows (see
    ``frequent_strings``): their matches are sent to all tasks, and their rows are dealt evenly
    instead of meeting in one task.
    """
    columns = ["doi", "author_idx", "author_name", "affiliation_idx", "affiliation", *(keep or [])]
    m = current.select("affiliation", "ror_id")
    rows = unassigned_rows(rel).select(*columns)
    if frequent is None:
        joined = rows.join(m, "affiliation")
    else:
        known = F.broadcast(frequent.join(m, "affiliation", "left").select(
            "affiliation", F.col("ror_id").alias("_known"), F.lit(True).alias("_frequent")))
        place = 1 + F.pmod(F.xxhash64("doi", "author_idx"), F.lit(DEALT_TO)).cast("int")
        dealt = rows.join(known, "affiliation", "left").withColumn(
            "_place", F.when(F.col("_frequent"), place).otherwise(0))
        # No match has a place above 0, so rows of frequent strings only pass through.
        joined = (dealt.join(m.withColumn("_place", F.lit(0)), ["affiliation", "_place"], "left")
                  .withColumn("ror_id", F.coalesce("_known", "ror_id")).where(F.col("ror_id").isNotNull()))
    return joined.select(*columns[:5], "ror_id", *columns[5:])


def enriched_works(flat: DataFrame, flags: tuple[str, ...] = ()) -> DataFrame:
    """Nest enriched rows per DOI.

    ``flat`` needs doi, author_idx, author_name, affiliation_idx,
    affiliation, ror_id, and file_path/line_no for tie order.  Rows are
    grouped per (doi, author_idx) first, so a work with very many rows is
    spread over tasks by creator; only the per-creator rows are then
    gathered by doi into the one nested record each work gets.  Each boolean
    column in ``flags`` is true for a work when it is for any of its rows.
    """
    cols = flat.columns
    file_key = F.col("file_path") if "file_path" in cols else F.lit(None).cast("string")
    line_key = F.col("line_no") if "line_no" in cols else F.lit(None).cast("bigint")
    entry = F.struct(
        F.col("affiliation_idx").alias("k1"), file_key.alias("k2"), line_key.alias("k3"),
        F.col("affiliation").alias("name"), F.col("ror_id").alias("id"))
    creators = (flat.groupBy("doi", "author_idx")
                .agg(F.min("author_name").alias("name"),
                     F.array_sort(F.collect_list(entry)).alias("_affs"),
                     *[F.max(f).alias(f) for f in flags]))
    affiliation = F.transform("_affs", lambda a: F.struct(
        a["name"].alias("name"),
        a["id"].alias("affiliationIdentifier"),
        F.lit(SCHEME).alias("affiliationIdentifierScheme"),
        F.lit(SCHEME_URI).alias("schemeUri")))
    works = (creators.groupBy("doi")
             .agg(F.array_sort(F.collect_list(
                 F.struct("author_idx", "name", affiliation.alias("affiliation")))).alias("_c"),
                  *[F.max(f).alias(f) for f in flags]))
    return works.select("doi", F.transform("_c", lambda c: F.struct(
        c["name"].alias("name"), c["affiliation"].alias("affiliation"))).alias("creators"), *flags)


def works_to_republish(rel: DataFrame, matched_lines: DataFrame) -> DataFrame:
    """Works whose enriched record is new or changed since the last lookup run.

    The last run is the highest ``run_id`` with a well-formed match line.  Each string
    gets its match with and without that run's lines in one grouping.  A record
    changes exactly when one of its rows has another match than before, so works are
    nested once and never compared.  ``change`` is 'new' when no row had a match before.
    """
    lines = well_formed_matches(matched_lines)
    last = lines.agg(F.max("run_id").alias("r")).scalar()
    order = F.struct("run_id", "line_no")
    both = (lines.withColumn("_earlier", F.col("run_id") < last).groupBy("affiliation")
            .agg(F.max_by("ror_id", order).alias("ror_id"),
                 F.max_by("ror_id", F.when(F.col("_earlier"), order)).alias("_before")))
    rows = unassigned_rows(rel).join(both, "affiliation").select(
        "doi", "author_idx", "author_name", "affiliation_idx", "affiliation", "ror_id", "file_path", "line_no",
        F.col("_before").isNotNull().alias("_known"), (~F.col("_before").eqNullSafe(F.col("ror_id"))).alias("_changed"))
    return enriched_works(rows, flags=("_known", "_changed")).where("_changed").select(
        "doi", F.when(F.col("_known"), "changed").otherwise("new").alias("change"), "creators")


def organisation_output(rel: DataFrame, current: DataFrame, names: DataFrame) -> DataFrame:
    """Works per organisation and publication year, and how many only the new matches add.

    ``rel`` also holds ``year``.  A row counts for the id its source gives, else for the
    match of its string.  Rows are reduced to one per work, string and id before the
    join, and to one per organisation and work before the count.
    """
    rows = rel.groupBy("doi", "year", "affiliation", "existing_ror_id").agg(F.lit(1).alias("_one"))
    m = current.select(F.col("affiliation").alias("_string"), F.col("ror_id").alias("_match"))
    joined = rows.join(m, (F.col("affiliation") == F.col("_string")) & F.col("existing_ror_id").isNull(), "left")
    works = (joined.select("doi", "year", F.coalesce("existing_ror_id", "_match").alias("ror_id"),
                           F.col("existing_ror_id").isNotNull().alias("_given"))
             .where(F.col("ror_id").isNotNull())
             .groupBy("ror_id", "year", "doi").agg(F.max("_given").alias("_given")))
    counts = works.groupBy("ror_id", "year").agg(
        F.count(F.lit(1)).alias("works"), F.count_if(~F.col("_given")).alias("works_added"))
    return with_name(counts, "ror_id", names, "ror_name").select("ror_id", "ror_name", "year", "works", "works_added")


def user_disagreements(aggregated: DataFrame) -> DataFrame:
    """Fingerprints with two or more distinct source ids, all (id, name, count) sorted by id."""
    return (aggregated.groupBy("affiliation_hash")
            .agg(F.min("affiliation").alias("affiliation"),
                 F.count(F.lit(1)).alias("_n"),
                 F.array_sort(F.collect_list(F.struct("ror_id", "ror_name", "count"))).alias("ror_ids"))
            .where(F.col("_n") >= 2)
            .select(F.lit("user").alias("type"), "affiliation", "affiliation_hash", "ror_ids"))


def match_disagreements(aggregated: DataFrame, current: DataFrame, names: DataFrame) -> DataFrame:
    """Source ids that differ from the current match of the same fingerprint."""
    m = current.select(F.col("affiliation_hash").alias("_mh"), F.col("ror_id").alias("matched_ror_id"))
    joined = aggregated.join(
        m, (aggregated["affiliation_hash"] == m["_mh"]) & (aggregated["ror_id"] != m["matched_ror_id"]))
    named = with_name(joined, "matched_ror_id", names, "matched_ror_name")
    return named.select(
        F.lit("match").alias("type"), "affiliation", "affiliation_hash",
        F.col("ror_id").alias("existing_ror_id"), F.col("ror_name").alias("existing_ror_name"),
        F.col("count").alias("existing_count"), "matched_ror_id", "matched_ror_name")


DISAGREEMENT_COLUMNS = [
    "type", "affiliation", "affiliation_hash", "ror_ids", "existing_ror_id",
    "existing_ror_name", "existing_count", "matched_ror_id", "matched_ror_name",
]


def disagreements(user: DataFrame, match: DataFrame) -> DataFrame:
    """Both kinds in one tagged table; fields of the other kind are null."""
    return user.unionByName(match, allowMissingColumns=True).select(*DISAGREEMENT_COLUMNS)


def agreement_by_organisation(aggregated: DataFrame, current: DataFrame) -> DataFrame:
    """Per source id among fingerprints with a match: rows agreeing and disagreeing with it."""
    m = current.select(F.col("affiliation_hash").alias("_mh"), F.col("ror_id").alias("_mid"))
    joined = aggregated.join(m, aggregated["affiliation_hash"] == m["_mh"])
    same = F.col("_mid") == F.col("ror_id")
    out = (joined.groupBy("ror_id")
           .agg(F.min("ror_name").alias("ror_name"),
                F.sum(F.when(same, F.col("count")).otherwise(0)).cast("bigint").alias("agree"),
                F.sum(F.when(same, 0).otherwise(F.col("count"))).cast("bigint").alias("disagree")))
    return out.withColumn("agreement_rate",
                          F.col("agree") / (F.col("agree") + F.col("disagree")))


def variant_groups(rel: DataFrame, current: DataFrame) -> DataFrame:
    """Groups of distinct affiliation strings that differ only in case or spacing.

    Fingerprints are taken over the raw bytes, so such strings are looked up
    and counted apart.  Per folded form with two or more raw strings: the
    number of raw strings, their relationship rows, how many of them have a
    current match, and how many distinct organisation ids those matches give
    (two or more means the variants already resolve differently).

    Rows are counted per raw string first (partial aggregation, so a hot
    string is one row before any shuffle), joined to the one current match of
    each string, then grouped by the folded form.  No group is collected into
    a list; ``example`` is its smallest raw string.
    """
    per_string = rel.groupBy("affiliation").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_string.join(current.select("affiliation", "ror_id"), "affiliation", "left")
    groups = (joined.groupBy(folded_text(F.col("affiliation")).alias("folded"))
              .agg(F.count(F.lit(1)).alias("variants"),
                   F.sum("_rows").cast("bigint").alias("rows"),
                   F.count("ror_id").alias("matched_variants"),
                   F.countDistinct("ror_id").alias("distinct_ror_ids"),
                   F.min("affiliation").alias("example"))
              .where(F.col("variants") >= 2))
    return groups.select(
        "folded", fingerprint(F.col("folded")).alias("folded_hash"), "variants", "rows",
        "matched_variants", "distinct_ror_ids", "example",
        (F.col("distinct_ror_ids") >= 2).alias("conflicting"))


def retired_assignments(rel: DataFrame, current: DataFrame, registry: DataFrame) -> DataFrame:
    """Assignments to organisations whose latest registry record is not active.

    One row per (organisation, source): 'source' counts the distinct strings
    and the relationship rows that carry the id in the source; 'match' counts
    the current match strings resolving to it and the rows without a source
    id that those matches would enrich.  Relationship rows are counted once
    per (string, source id) with partial aggregation, so a hot string or id
    is one row before any join; both sides are read from that one
    aggregation (fenced, so each side's filters stay above it and its
    shuffle is shared).
    """
    from affil.operators.extract import fence_rows
    status = (registry.groupBy("org_id").agg(F.max_by("status", "dump_seq").alias("status"))
              .where(F.col("status") != "active")
              .select(F.col("org_id").alias("ror_id"), "status"))
    pairs = fence_rows(rel.groupBy("affiliation", "existing_ror_id")
                       .agg(F.count(F.lit(1)).alias("_rows")))
    source = (existing_rows(pairs).groupBy(F.col("existing_ror_id").alias("ror_id"))
              .agg(F.count(F.lit(1)).alias("affiliations"), F.sum("_rows").alias("rows"))
              .withColumn("source", F.lit("source")))
    per_string = unassigned_rows(pairs).select("affiliation", "_rows")
    matched = (current.select("affiliation", "ror_id").join(per_string, "affiliation", "left")
               .groupBy("ror_id")
               .agg(F.count(F.lit(1)).alias("affiliations"),
                    F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))
               .withColumn("source", F.lit("match")))
    both = source.unionByName(matched)
    return both.join(status, "ror_id").select(
        "ror_id", "status", "source", F.col("affiliations").cast("bigint").alias("affiliations"),
        F.col("rows").cast("bigint").alias("rows"))
