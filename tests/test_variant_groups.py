"""Case- and space-variant groups of affiliation strings, on made-up rows."""

from pyspark.sql import functions as F

from affil.functions.fingerprint import fingerprint_text
from affil.functions.text import folded_text
from affil.operators import reconcile


def test_folded_text(spark):
    cases = ["  Univ\tof  X ", "UNIV OF X", "univ of x", "　École  Normale", "   ", "", "Ab"]
    got = [r.f for r in spark.createDataFrame([(c,) for c in cases], "s string")
           .select(folded_text(F.col("s")).alias("f")).collect()]
    assert got == ["univ of x", "univ of x", "univ of x", "école normale", "", "", "ab"]


def test_variant_groups(spark):
    # Made-up relationship rows: (affiliation, existing id); rows without an
    # id and with one both count.
    rel_rows = [("Univ of X", None)] * 3 + [("UNIV OF X", "https://ror.org/e1"),
                                            ("univ  of x", None), ("Lab Y", None),
                                            ("lab y", None), ("Solo", None), ("   ", None),
                                            (" ", None), ("École", None), ("école", None)]
    rel = spark.createDataFrame(rel_rows, "affiliation string, existing_ror_id string")
    current = spark.createDataFrame(
        [("Univ of X", "https://ror.org/a"), ("UNIV OF X", "https://ror.org/b"),
         ("Lab Y", "https://ror.org/c"), ("lab y", "https://ror.org/c"), ("Solo", "https://ror.org/d")],
        "affiliation string, ror_id string")
    got = {r.folded: r for r in reconcile.variant_groups(rel, current).collect()}
    assert set(got) == {"univ of x", "lab y", "", "école"}
    x = got["univ of x"]
    assert (x.variants, x.rows, x.matched_variants, x.distinct_ror_ids, x.example, x.conflicting) == \
        (3, 5, 2, 2, "UNIV OF X", True)
    assert x.folded_hash == fingerprint_text("univ of x")
    y = got["lab y"]
    assert (y.variants, y.rows, y.matched_variants, y.distinct_ror_ids, y.conflicting) == (2, 2, 2, 1, False)
    blank = got[""]
    assert (blank.variants, blank.rows, blank.matched_variants, blank.distinct_ror_ids) == (2, 2, 0, 0)
    assert got["école"].example == "École"
