"""Reconcile queries: enrichment with the current matches and the audit of source ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.operators import extract, name_match, reconcile
from affil.operators.registry import with_name
from affil.plans.common import current_matches, names, relationships, table


def _rel(spark, base_dir, keep=None, with_hash=True):
    return relationships(spark, base_dir, keep=keep, with_hash=with_hash)


def existing_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author-affiliation pairs whose source already carries an organisation id, with its name."""
    return reconcile.existing_assignments(_rel(spark, base_dir, with_hash=False),
                                          names(spark, base_dir))


def existing_aggregated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source ids counted per fingerprint and id, labelled by the smallest string of the fingerprint."""
    return reconcile.existing_aggregated(_rel(spark, base_dir, with_hash=False),
                                         names(spark, base_dir))


def enriched_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a source id that receive an organisation id from the current matches."""
    return reconcile.enriched_flat(_rel(spark, base_dir, with_hash=False),
                                   current_matches(spark, base_dir, with_hash=False))


def enriched_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested enriched works: per DOI, creators with their newly matched affiliations."""
    flat = reconcile.enriched_flat(
        _rel(spark, base_dir, keep=["file_path", "line_no"], with_hash=False),
        current_matches(spark, base_dir, with_hash=False), keep=["file_path", "line_no"])
    return reconcile.enriched_works(flat)


def user_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints to which sources gave more than one distinct organisation id."""
    return reconcile.user_disagreements(existing_aggregated(spark, base_dir))


def match_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source ids that differ from the current match of the same fingerprint."""
    return reconcile.match_disagreements(existing_aggregated(spark, base_dir),
                                         current_matches(spark, base_dir), names(spark, base_dir))


def disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and match disagreements in one tagged table."""
    agg = existing_aggregated(spark, base_dir)
    return reconcile.disagreements(
        reconcile.user_disagreements(agg),
        reconcile.match_disagreements(agg, current_matches(spark, base_dir), names(spark, base_dir)))


def unknown_existing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source ids the registry has no name for, with rows, distinct strings and works."""
    rows = reconcile.existing_rows(_rel(spark, base_dir, with_hash=False))
    # Distinct counts per id first: the registry then meets one row per id, whatever its share of the rows.
    counts = (rows.groupBy(F.col("existing_ror_id").alias("ror_id"), "affiliation", "doi")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("ror_id").agg(F.sum("_n").cast("bigint").alias("rows"),
                                     F.countDistinct("affiliation").alias("affiliations"),
                                     F.countDistinct("doi").alias("works")))
    return counts.join(names(spark, base_dir).select("ror_id"), "ror_id", "left_anti")


def agreement_by_organisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source id among matched fingerprints: rows agreeing and disagreeing with the match."""
    agg = existing_aggregated(spark, base_dir)
    return reconcile.agreement_by_organisation(agg, current_matches(spark, base_dir)).select(
        "ror_id", "ror_name", "agree", "disagree", "agreement_rate")


def org_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per matched organisation: distinct strings resolving to it and the unassigned rows they cover."""
    current = current_matches(spark, base_dir, with_hash=False)
    # Rows are counted per string before the join, so a frequent string is one row there.
    per_string = (reconcile.unassigned_rows(_rel(spark, base_dir, with_hash=False))
                  .groupBy("affiliation").agg(F.count(F.lit(1)).alias("_n")))
    joined = (current.join(per_string, "affiliation", "left").groupBy("ror_id")
              .agg(F.count(F.lit(1)).alias("variants"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows")))
    return with_name(joined, "ror_id", names(spark, base_dir), "ror_name").select(
        "ror_id", "ror_name", "variants", "rows")


def reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run extract and reconcile end to end (all four outputs written by one run)
    and report the output counts read from what was written."""
    from affil.plans.jobs import reconcile_counts, reconcile_job
    from affil.session import new_job_dir
    return reconcile_counts(spark, reconcile_job(spark, base_dir, new_job_dir(spark, "reconcile")))


def affiliation_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affiliation strings that differ only in case or spacing, grouped by their
    folded form, with rows, matched variants and distinct matched ids; shows
    what case/space folding before fingerprinting would merge and where the
    variants already resolve to different organisations."""
    return reconcile.variant_groups(_rel(spark, base_dir, with_hash=False),
                                    current_matches(spark, base_dir, with_hash=False))


def matches_to_retired_organisations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-provided ids and current matches that point to organisations whose
    latest registry record is inactive or withdrawn, with the strings and
    relationship rows concerned, to find assignments to organisations that no
    longer exist."""
    return reconcile.retired_assignments(_rel(spark, base_dir, with_hash=False),
                                         current_matches(spark, base_dir, with_hash=False),
                                         table(spark, base_dir, "org_registry"))


def works_to_republish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works whose enriched record the last lookup run made or changed, so that only
    these are published again."""
    return reconcile.works_to_republish(_rel(spark, base_dir, keep=["file_path", "line_no"], with_hash=False),
                                        table(spark, base_dir, "matched_lines"))


def organisation_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works per organisation and publication year, with those that only the new matches add."""
    works = extract.parse_works(table(spark, base_dir, "work_lines"), keep=[])
    dated = works.withColumn("year", extract.publication_year(F.col("v")))
    return reconcile.organisation_output(extract.work_relationships(dated, ["year"], with_hash=False),
                                         current_matches(spark, base_dir, with_hash=False), names(spark, base_dir))


def registry_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisations proposed for strings without a match, by registry names found inside them."""
    from affil.plans.matches import affiliation_lookup_status
    unmatched = affiliation_lookup_status(spark, base_dir).where(F.col("status") != "matched")
    return name_match.propose_organisations(unmatched, table(spark, base_dir, "org_registry"))
