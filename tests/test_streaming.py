"""Streams restart from their checkpoint and never append a line twice."""

import datetime
import json
import os

import brute
from conftest import expected_rows, rows_of
from affil.streaming import jobs

SCHEMA = "file_path string, line_no bigint, value string, client_id string, landed_at timestamp"


# Made-up work records for the test.
def _line(i, *affs, day=1, doi=None, updated="1704067200Z"):
    value = json.dumps({"id": f"10.9/{i}" if doi is None else doi, "attributes": {
        "updated": updated, "creators": [{"name": "N", "affiliation": list(affs)}]}})
    return ("w.jsonl.gz", i, value, "c", datetime.datetime(2024, 1, day, 12))


def _drop(spark, folder, name, rows):
    """Land one Parquet file of lines in the watched folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({
        "file_path": pa.array(cols[0], pa.string()), "line_no": pa.array(cols[1], pa.int64()),
        "value": pa.array(cols[2], pa.string()), "client_id": pa.array(cols[3], pa.string()),
        "landed_at": pa.array([d.replace(tzinfo=datetime.timezone.utc) for d in cols[4]],
                              pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_relationship_stream_restarts_without_duplicates(spark, scratch):
    src = os.path.join(scratch, "src")
    paths = jobs.StreamPaths(os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
    first = [_line(1, "A", "B"), _line(2, "A")]
    second = [_line(3, "C"), _line(4, "", "A ")]
    _drop(spark, src, "batch1", first)
    jobs.stream_relationships(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    # A restart with nothing new appends nothing.
    jobs.stream_relationships(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    assert spark.read.parquet(paths.sink).count() == 3
    _drop(spark, src, "batch2", second)
    jobs.stream_relationships(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    want = expected_rows([r for row in first + second for r in brute.relationships(row[2])])
    assert rows_of(spark.read.parquet(paths.sink)) == want


def test_new_affiliations_keep_seen_strings_across_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    paths = jobs.StreamPaths(os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
    _drop(spark, src, "b1", [_line(1, "A", "B", day=2), _line(2, "A", day=1)])
    jobs.stream_new_affiliations(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    _drop(spark, src, "b2", [_line(3, "A", "C", day=5)])
    jobs.stream_new_affiliations(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    got = {r.affiliation: (r.affiliation_hash, r.first_landed_at.day)
           for r in spark.read.parquet(paths.sink).collect()}
    assert got == {"A": (brute.fp("A"), 1), "B": (brute.fp("B"), 2), "C": (brute.fp("C"), 5)}


def test_daily_counts_sum_over_batches(spark, scratch):
    src = os.path.join(scratch, "src")
    paths = jobs.StreamPaths(os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
    _drop(spark, src, "b1", [_line(1, "A", day=1), _line(2, "B", day=5)])
    jobs.stream_daily_ingest(jobs.work_line_stream(spark, src, "*.parquet", files_per_batch=1), paths)
    _drop(spark, src, "b2", [_line(3, "C", day=5), ("w", 9, "not json", "c", datetime.datetime(2024, 1, 7))])
    jobs.stream_daily_ingest(jobs.work_line_stream(spark, src, "*.parquet", files_per_batch=1), paths)
    got = {r.day.day: (r.lines, r.late_lines, r.no_updated) for r in jobs.daily_totals(spark, paths.sink).collect()}
    # updated is 2024-01-01 00:00 UTC: day 5 lines are late, day 1 is not; day 7 has no work.
    assert got == {1: (1, 0, 0), 5: (2, 2, 0)}


def test_new_affiliations_without_broadcast(spark, scratch, monkeypatch):
    # A zero limit takes the shuffle join for strings seen in earlier batches.
    monkeypatch.setattr(jobs, "BROADCAST_LIMIT_BYTES", 0)
    src = os.path.join(scratch, "src")
    paths = jobs.StreamPaths(os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
    _drop(spark, src, "b1", [_line(1, "A", "B", day=2)])
    jobs.stream_new_affiliations(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    _drop(spark, src, "b2", [_line(3, "A", "C", day=5), _line(4, "B ", day=3)])
    jobs.stream_new_affiliations(jobs.work_line_stream(spark, src, "*.parquet"), paths)
    got = {r.affiliation: r.first_landed_at.day for r in spark.read.parquet(paths.sink).collect()}
    assert got == {"A": 2, "B": 2, "C": 5, "B ": 3}


def test_streams_read_a_table_of_several_files(spark, scratch):
    """A string may land earlier in a later batch, and 'updated' may be a very long number."""
    from affil.plans import streams
    _drop(spark, os.path.join(scratch, "work_lines.parquet"), "part-0", [_line(1, "A", day=5)])
    _drop(spark, os.path.join(scratch, "work_lines.parquet"), "part-1", [_line(2, "A", day=2, updated="9" * 40 + "Z")])
    assert streams.stream_extract_relationships(spark, scratch).count() == 2
    assert [r.first_landed_at.day for r in streams.stream_new_affiliations(spark, scratch).collect()] == [2]
    got = {r.day.day: (r.lines, r.late_lines, r.no_updated) for r in streams.ingest_by_day(spark, scratch).collect()}
    assert got == {2: (1, 0, 0), 5: (1, 1, 0)}


def test_earliest_landing_over_batches(spark, scratch):
    src = os.path.join(scratch, "src")
    for limit in (jobs.BROADCAST_LIMIT_BYTES, 0):
        paths = jobs.StreamPaths(os.path.join(scratch, f"sink{limit}"), os.path.join(scratch, f"ck{limit}"))
        for i, day in enumerate((5, 2, 3)):
            _drop(spark, f"{src}{limit}", f"b{i}", [_line(i, "A", day=day)])
            jobs.stream_new_affiliations(jobs.work_line_stream(spark, f"{src}{limit}"), paths)
        assert [r.first_landed_at.day for r in jobs.first_arrivals(spark, paths.sink).collect()] == [2]


def test_newest_version_of_a_work_replaces_earlier_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    paths = jobs.StreamPaths(os.path.join(scratch, "sink"), os.path.join(scratch, "ck"))
    batches = [
        [_line(1, "old", doi="w", updated="5Z"), _line(2, "kept", doi=""), _line(3, "gone", doi="x")],
        [_line(4, "new", "new2", doi="w", updated="10Z"), _line(5, doi="x", day=2), _line(6, "also kept", doi="")],
        [_line(7, "late", doi="w", updated="7Z", day=9), _line(8, "undated", doi="w", updated=None, day=9)],
    ]
    for i, rows in enumerate(batches):
        _drop(spark, src, f"b{i}", rows)
        jobs.stream_works(jobs.work_line_stream(spark, src), paths)
    got = sorted((r.doi, r.affiliation) for r in jobs.current_relationships(spark, paths.sink).collect())
    assert got == [("", "also kept"), ("", "kept"), ("w", "new"), ("w", "new2")]
