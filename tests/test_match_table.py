"""The kept match table: merges in any order, after a stop, and what they rewrite."""
import os
import random

import pytest

from affil.operators.matches import latest_match
from affil.plans.matches import match_table_updates
from affil.sources.match_table import MatchTable

LINES = "run_id int, line_no bigint, affiliation string, ror_id string"


def rows(df):
    return sorted(map(tuple, df.select("affiliation", "affiliation_hash", "ror_id", "run_id").collect()))


def test_merges_in_any_order_give_the_latest_match(spark, scratch):
    rng = random.Random(2)
    lines = [(run, n, rng.choice([None, *"abcdefgh", "Hot"]), rng.choice([None, "r1", "r2", "r3"]))
             for run in range(1, 5) for n in range(30)]
    df = spark.createDataFrame(lines, LINES)
    want = rows(latest_match(df))
    for order in ([1, 2, 3, 4], [3, 1, 4, 2]):
        kept = MatchTable(spark, os.path.join(scratch, f"t{order[0]}"), parts=4)
        for run in order:
            kept.merge(df.where(f"run_id = {run}"))
        assert rows(kept.current()) == want
        version = kept.version
        again = kept.merge(df.where("run_id < 3"))
        assert (again.inserted, again.changed, again.confirmed, kept.version) == (0, 0, 0, version)
        assert rows(MatchTable(spark, kept.root).current()) == want


def test_only_touched_parts_are_rewritten(spark, scratch):
    kept = MatchTable(spark, scratch, parts=16)
    kept.merge(spark.createDataFrame([(1, i, f"Lab {i}", "r1") for i in range(200)], LINES))
    before = dict(kept.places)
    merged = kept.merge(spark.createDataFrame([(2, 1, "Lab 7", "r2"), (2, 2, "Lab 7", "r1"), (2, 3, None, "r1")], LINES))
    assert (merged.inserted, merged.changed, merged.confirmed, merged.malformed) == (0, 0, 1, 1)
    assert len(before) == 16 and sum(before[p] != kept.places[p] for p in before) == 1
    assert kept.current().count() == 200


def test_a_stopped_merge_leaves_the_version_before(spark, scratch, monkeypatch):
    first = spark.createDataFrame([(1, 1, "A", "r1")], LINES)
    second = spark.createDataFrame([(2, 1, "A", "r2"), (2, 2, "B", "r2")], LINES)
    MatchTable(spark, scratch).merge(first, ["one"])
    with monkeypatch.context() as stop:
        stop.setattr(MatchTable, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            MatchTable(spark, scratch).merge(second, ["two"])
    kept = MatchTable(spark, scratch)
    assert [r[0::2] for r in rows(kept.current())] == [("A", "r1")]
    kept.merge(second, ["two"])
    assert [r[0::2] for r in rows(kept.current())] == [("A", "r2"), ("B", "r2")]
    assert {r.batch for r in kept.merged_batches().collect()} == {"one", "two"}


def test_report_of_all_runs(spark, data_dir):
    report = match_table_updates(spark, data_dir).orderBy("run_id").collect()
    lines = spark.read.parquet(f"{data_dir}/matched_lines.parquet")
    strings = 0
    for r in report:
        strings += r.inserted
        sofar = latest_match(lines.where(f"run_id <= {r.run_id}"))
        assert r.strings == strings == sofar.count()
        assert r.organisations == sofar.select("ror_id").distinct().count()
        now = lines.where(f"run_id = {r.run_id} AND affiliation IS NOT NULL AND ror_id IS NOT NULL")
        assert r.inserted + r.changed + r.confirmed == now.select("affiliation").distinct().count()
