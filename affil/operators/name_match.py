"""Organisations proposed for affiliation strings by finding registry names inside them.

Words are maximal runs of Unicode letters, combining marks and digits, lower-cased; a
name fits a string when its words occur there as an unbroken sequence.  So case,
punctuation and spacing do not matter, accents do, and parts of words never fit.

Each name is filed under its first words, at most ``KEY_WORDS``, and each string looks
up the runs of that many words and fewer that it holds.  The join therefore never
compares a string with names that do not begin in it, and names of any length are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affil.operators.registry import latest_records

KEY_WORDS = 4


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def _phrase(items: Column) -> Column:
    # A space on either side, so that one phrase lies in another only at word limits.
    return F.concat(F.lit(" "), F.array_join(items, " "), F.lit(" "))


def registry_names(registry: DataFrame) -> DataFrame:
    """Every name with words in the latest record of each organisation, with its key and phrase."""
    names = latest_records(registry).select(F.col("org_id").alias("ror_id"), F.explode("names.value").alias("name"))
    return (names.distinct().withColumn("_w", words(F.col("name"))).where(F.size("_w") > 0)
            .select("ror_id", "name", F.size("_w").cast("bigint").alias("words"), _phrase(F.col("_w")).alias("_name"),
                    F.array_join(F.slice("_w", 1, KEY_WORDS), " ").alias("_key")))


def propose_organisations(strings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per distinct ``affiliation`` that some name fits: the fitting name with most words
    (ties: smallest organisation id, then smallest name) and the number of organisations
    with a fitting name.  Strings that are null, empty or fitted by no name give no row."""
    split = strings.select("affiliation", words(F.col("affiliation")).alias("_w"))
    starts = F.transform(F.sequence(F.lit(1), F.size("_w")), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(KEY_WORDS), F.size("_w") - i + 1)),
        lambda n: F.array_join(F.slice("_w", i, n), " ")))
    keys = split.where(F.size("_w") > 0).select(
        "affiliation", _phrase(F.col("_w")).alias("_text"), F.explode(F.array_distinct(F.flatten(starts))).alias("_key"))
    fits = keys.join(registry_names(registry), "_key").where(F.contains("_text", "_name"))
    best = F.struct((-F.col("words")).alias("n"), "ror_id", "name")
    # One row per organisation first, so organisations are counted without a distinct set.
    per_org = fits.groupBy("affiliation", "ror_id").agg(F.min(best).alias("_best"))
    return (per_org.groupBy("affiliation").agg(F.min("_best").alias("_best"), F.count(F.lit(1)).alias("candidates"))
            .select("affiliation", "_best.ror_id", F.col("_best.name").alias("matched_name"),
                    (-F.col("_best.n")).alias("words"), "candidates"))
