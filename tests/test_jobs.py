"""The batch jobs end to end: delivered files, lookup with resume, live lookup, reconcile outputs."""

import gzip
import json
import os
import time

import pytest
from pyspark.sql import functions as F

import sys

from pyspark import cloudpickle

from affil.functions.fingerprint import fingerprint_text
from affil.plans import jobs

# The stub service below runs inside tasks; ship it with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


# Made-up work records for the test.
def _work(doi, *affs):
    return json.dumps({"id": doi, "attributes": {"creators": [{"name": "A", "affiliation": list(affs)}]}})


def test_extract_from_delivered_files(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_gz(f"{src}/2024/01/part.jsonl.gz", [_work("10.1/1", "Univ A", "Univ B"), "", "garbage"])
    _write_gz(f"{src}/2024/02/part.jsonl.gz", [_work("10.1/2", "Univ A")])
    _write_gz(f"{src}/late/2023/12/31/rest.jsonl.gz", [_work("10.1/3", {"name": "Lab"})])
    _write_gz(f"{src}/late/blank.jsonl.gz", ["", "  "])
    with open(f"{src}/2024/manifest.json", "w") as f:
        f.write(_work("10.1/x", "ignored") + "\n")
    # A truncated gzip file and one of two members: the first is listed, the second read whole.
    good = gzip.compress(("\n".join(_work(f"10.1/t{i}", f"T{i}") for i in range(2000)) + "\n").encode())
    with open(f"{src}/2024/02/cut.jsonl.gz", "wb") as f:
        f.write(good[: len(good) // 2])
    with open(f"{src}/2024/02/two.jsonl.gz", "wb") as f:
        f.write(b"".join(gzip.compress((_work(f"10.1/m{i}", "M") + "\n").encode()) for i in (1, 2)))
    out = jobs.run_extract_files(spark, src, os.path.join(scratch, "out"), skip_damaged=True)
    rel = spark.read.parquet(out.relationships)
    dois = {r.doi for r in rel.select("doi").distinct().collect()}
    assert {"10.1/1", "10.1/2", "10.1/3"} <= dois and "10.1/x" not in dois
    assert "10.1/m1" in dois and "10.1/m2" in dois and not any(d.startswith("10.1/t") for d in dois)
    (bad,) = spark.read.parquet(os.path.join(scratch, "out", "damaged_files")).collect()
    assert bad.file_path.endswith("2024/02/cut.jsonl.gz") and bad.error
    uniq = {r.affiliation: r.affiliation_hash for r in spark.read.parquet(out.unique_affiliations).collect()}
    assert uniq["Univ A"] == fingerprint_text("Univ A") and "Lab" in uniq
    lines = {(r.file_path.split("/in/")[-1], r.line_no) for r in rel.select("file_path", "line_no").collect()}
    assert {("2024/01/part.jsonl.gz", 1), ("2024/02/part.jsonl.gz", 1), ("late/2023/12/31/rest.jsonl.gz", 1)} <= lines


def test_extract_without_files_writes_nothing(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    assert jobs.run_extract_files(spark, os.path.join(scratch, "empty"), os.path.join(scratch, "o")) is None
    assert not os.path.exists(os.path.join(scratch, "o"))


def test_lookup_job_resumes_without_repeating(spark, scratch, data_dir):
    out_dir = os.path.join(scratch, "lookup")
    first = jobs.run_lookup(spark, data_dir, out_dir)
    n = first.committed().count()
    assert first.wrote and n > 0
    again = jobs.run_lookup(spark, data_dir, out_dir)
    assert not again.wrote
    assert again.committed().count() == n
    assert first.matches().where(F.col("ror_id").isNull()).count() == 0
    assert first.failures().where(F.col("error").isNull()).count() == 0


class StubService:
    """Made-up service answers keyed by affiliation and request kind."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, request, attempt):
        import urllib.parse
        query = request.url.split("affiliation=", 1)[1]
        single = query.endswith("&single_search")
        core = query[: -len("&single_search")] if single else query
        quoted = core.startswith('"')
        aff = urllib.parse.unquote(core.strip('"'))
        kind = ("q_" if quoted else "u_") + ("single" if single else "multi")
        seq = self.answers.get((aff, kind), [(200, None, '{"items":[]}')])
        answer = seq[min(attempt, len(seq) - 1)]
        if answer == "transport":
            raise ConnectionError("made-up transport failure")
        return answer


CHOSEN = '{"items":[{"chosen":false,"organization":{"id":"r-other"}},{"chosen":true,"organization":{"id":"%s"}}]}'


def test_live_lookup_cascade(spark, scratch):
    answers = {
        ("Alpha", "q_single"): [(200, None, CHOSEN % "r-alpha")],
        ("Beta", "q_single"): [(500, None, "")],
        ("Beta", "u_single"): [(200, None, CHOSEN % "r-beta")],
        ("Gamma", "q_single"): [(429, 1, ""), (429, None, ""), (429, None, "")],
        ("Gamma", "q_multi"): [(200, None, CHOSEN % "r-gamma")],
        ("Delta", "q_single"): [(503, None, "")],
        ("Delta", "q_multi"): ["transport", "transport", "transport"],
        ("Delta", "u_multi"): [(404, None, "")],
        ("Eps", "q_single"): [(200, None, "{}")],
        ("Eps", "q_multi"): [(200, None, '{"items":[]}')],
    }
    pending = spark.createDataFrame([(a, fingerprint_text(a)) for a in ("Alpha", "Beta", "Gamma", "Delta", "Eps")],
                                    "affiliation string, affiliation_hash string")
    out = jobs.run_live_lookup(spark, pending, os.path.join(scratch, "live"), 1, StubService(answers), fallback=True,
                               sleep=lambda s: None, slice_strings=2)
    got = {r.affiliation: (r.ror_id, r.error) for r in out.committed().collect()}
    assert got == {
        "Alpha": ("r-alpha", None), "Beta": ("r-beta", None), "Gamma": ("r-gamma", None),
        "Delta": (None, "HTTP 404 Not Found"), "Eps": (None, "No match found"),
    }
    report = {r.affiliation: (r.calls, r.last_status)
              for r in jobs.live_lookup_report(spark, os.path.join(scratch, "live")).collect()}
    assert report == {"Alpha": (1, 200), "Beta": (2, 200), "Gamma": (4, 200), "Delta": (5, 404), "Eps": (2, 200)}
    # Nothing is left to ask, so a transport that always breaks is never called.
    again = jobs.run_live_lookup(spark, pending, os.path.join(scratch, "live"), 2, fetch=None, base_url="none:")
    assert not again.wrote and again.committed().count() == 5
    single = jobs.run_live_lookup(spark, pending, os.path.join(scratch, "live1"), 1, StubService(answers),
                                  sleep=lambda s: None)
    got1 = {r.affiliation: (r.ror_id, r.error) for r in single.committed().collect()}
    assert got1["Gamma"] == (None, "Max retries exceeded")
    assert got1["Delta"] == (None, "HTTP 503 Service Unavailable")
    assert got1["Eps"][1] is not None and got1["Eps"][0] is None


def test_one_chain_from_deliveries_to_enriched_works(spark, scratch):
    """Extract, live lookup and reconcile; a second run asks nothing and adds nothing."""
    lines = spark.createDataFrame([("f", 1, _work("10.1/a", "Alpha", "Old")), ("f", 2, _work("10.1/b", "Lost"))],
                                  "file_path string, line_no bigint, value string")
    matched = spark.createDataFrame([(1, 1, "Old", "r-before"), (2, 1, "Old", "r-old")],
                                    "run_id int, line_no bigint, affiliation string, ror_id string")
    failed = spark.createDataFrame([], "run_id int, line_no bigint, affiliation string, error string")
    registry = spark.createDataFrame([], "org_id string, names array<struct<value:string,types:array<string>,lang:string>>, "
                                         "dump_seq bigint")
    service = StubService({("Alpha", "q_single"): [(200, None, CHOSEN % "r-alpha")]})
    kept = os.path.join(scratch, "lookup")
    found = []
    for n, fetch in enumerate((service, None)):
        out = jobs.enrich_deliveries(spark, lines, matched, failed, registry, kept, os.path.join(scratch, f"out{n}"), 1,
                                     fetch=fetch, base_url="none:affiliation=" if fetch is None else jobs.http.DEFAULT_BASE_URL)
        found.append(spark.read.json(out.enriched_works).collect())
        sizes = [jobs.LookupOutput(spark, kept).committed().count(), jobs.LookupOutput(spark, kept).match_table().version]
        assert sizes == [2, 2]
    assert found[0] == found[1] and len(found[0]) == 1
    (creator,) = found[0][0].creators
    assert [(a.name, a.affiliationIdentifier) for a in creator.affiliation] == [("Alpha", "r-alpha"), ("Old", "r-old")]


def test_requests_are_dealt_to_tasks_within_the_limit(spark):
    from affil.operators.fetch import fetch_attempts
    requests = spark.range(1000).selectExpr("1 as run_id", "string(id) as affiliation", "'q_single' as kind", "'' as url")
    sent = fetch_attempts(requests, lambda request, attempt: (404, None, None), concurrency=50, threads=8)
    assert sent.select(F.spark_partition_id()).distinct().count() == 6
    assert sent.count() == 1000


def test_one_slow_request_does_not_hold_up_the_others():
    import threading

    import pandas as pd
    from affil.operators.fetch import _sender
    answered, others_done = [], threading.Event()

    def fetch(request, attempt):
        if request.affiliation == "slow":
            assert others_done.wait(60)
        answered.append(request.affiliation)
        if len(answered) == 30:
            others_done.set()
        return 404, None, None

    names = ["slow", *map(str, range(30))]
    batches = [pd.DataFrame({"run_id": 1, "affiliation": names[i:i + 4], "kind": "q_single", "url": ""}) for i in range(0, 31, 4)]
    got = pd.concat(_sender(fetch, 2, lambda s: None)(iter(batches)))
    assert answered[-1] == "slow" and sorted(got.affiliation) == sorted(names)


def test_sending_costs_little_beside_the_requests():
    from concurrent.futures import ThreadPoolExecutor

    import pandas as pd
    from affil.operators.fetch import _sender

    def seconds(run) -> float:
        start = time.process_time()
        run()
        return time.process_time() - start

    # Made-up strings, answered at once, so only the sender's own work takes time.
    requests = pd.DataFrame({"run_id": 1, "affiliation": [f"a{i}" for i in range(10000)], "kind": "q_single", "url": "u"})
    send = _sender(lambda request, attempt: (404, None, None), 10, lambda s: None)
    with ThreadPoolExecutor(10) as pool:
        plain = min(seconds(lambda: list(pool.map(str, range(10000)))) for _ in range(3))
    ratio = min(seconds(lambda: list(send(iter([requests])))) for _ in range(3)) / plain
    assert ratio < 2, ratio


def test_sender_passes_on_a_failure():
    import pandas as pd
    from affil.operators.fetch import _sender

    def stopped(seconds):
        raise KeyboardInterrupt

    requests = pd.DataFrame({"run_id": 1, "affiliation": ["a", "b", "c"], "kind": "q_single", "url": "u"})
    with pytest.raises(KeyboardInterrupt):
        list(_sender(lambda request, attempt: (429, None, None), 2, stopped)(iter([requests])))


def test_http_transport():
    import io
    import types
    import urllib.error
    from affil.operators.fetch import http_get

    def opener(url, timeout):
        assert timeout == 5
        if url == "busy":
            raise urllib.error.HTTPError(url, 429, "", {"Retry-After": "7"}, None)
        answer = io.BytesIO(b"{}")
        answer.status = 200
        return answer

    fetch = http_get(5, opener)
    assert fetch(types.SimpleNamespace(url="free"), 0) == (200, None, "{}")
    assert fetch(types.SimpleNamespace(url="busy"), 0) == (429, 7, None)


def test_reconcile_outputs_json_shapes(spark, scratch, data_dir):
    out = jobs.reconcile_job(spark, data_dir, os.path.join(scratch, "rec"))
    user = match = 0
    for path in os.listdir(out.disagreements):
        if not path.endswith(".json"):
            continue
        with open(os.path.join(out.disagreements, path)) as f:
            for line in f:
                d = json.loads(line)
                if d["type"] == "user":
                    user += 1
                    assert set(d) == {"type", "affiliation", "affiliation_hash", "ror_ids"}
                else:
                    match += 1
                    assert "ror_ids" not in d and "matched_ror_id" in d
    assert user > 0 and match > 0
    for path in os.listdir(out.enriched_works):
        if path.endswith(".json"):
            with open(os.path.join(out.enriched_works, path)) as f:
                for line in f:
                    w = json.loads(line)
                    for c in w["creators"]:
                        assert c["affiliation"]
                        for a in c["affiliation"]:
                            assert a["affiliationIdentifierScheme"] == "ROR"
                            assert a["schemeUri"] == "https://ror.org"


def test_extract_as_json_lines_omits_null_ids(spark, scratch):
    lines = spark.createDataFrame(
        [("f", 1, _work("10.1/j", "Plain", {"name": "Obj", "affiliationIdentifier": "r9",
                                             "affiliationIdentifierScheme": "ROR"}))],
        "file_path string, line_no bigint, value string")
    out = jobs.run_extract(spark, lines, os.path.join(scratch, "x"), fmt="json")
    records = []
    for folder, _, files in os.walk(out.relationships):
        for name in files:
            if name.endswith(".json"):
                with open(os.path.join(folder, name)) as f:
                    records += [json.loads(x) for x in f]
    by = {r["affiliation"]: r for r in records}
    assert "existing_ror_id" not in by["Plain"] and by["Obj"]["existing_ror_id"] == "r9"


def test_publish_subset_and_verify(spark, scratch, data_dir):
    from affil.plans import publish
    done = publish.run_publish(spark, data_dir, os.path.join(scratch, "pub"),
                               datasets=["ror_matches", "disagreements"])
    assert [p.dataset for p in done] == ["ror_matches", "disagreements"]
    assert all(r.ok for r in publish.verification(spark, done).collect())


def test_shard_count_by_size():
    from affil.plans.publish import SHARD_BYTES, shard_count
    assert [shard_count(n) for n in (0, 1, SHARD_BYTES, SHARD_BYTES + 1, 5 * SHARD_BYTES + SHARD_BYTES // 2)] \
        == [1, 1, 1, 2, 6]


def test_stored_sizes_from_listing(spark, scratch):
    from affil.plans.publish import stored_sizes
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    spark.range(0, 5000, 1, 3).write.parquet(a)
    spark.range(0, 10, 1, 1).selectExpr("cast(id as string) as s").write.json(b)
    want = {}
    for name, path in (("a", a), ("b", b)):
        files = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
        want[name] = (sum(os.path.getsize(os.path.join(path, f)) for f in files), len(files))
    got = {r.dataset: (r.size_bytes, r.files) for r in stored_sizes(spark, {"a": a, "b": b}).collect()}
    assert got == want


def test_delivered_line_numbers(spark, scratch):
    from affil.sources.files import read_work_files
    src = os.path.join(scratch, "in")
    _write_gz(f"{src}/a.jsonl.gz", ["x1", "x2", "x3"])
    _write_gz(f"{src}/d/b.jsonl.gz", ["y1", "", "y3"])
    want = {("a.jsonl.gz", 1, "x1"), ("a.jsonl.gz", 2, "x2"), ("a.jsonl.gz", 3, "x3"),
            ("b.jsonl.gz", 1, "y1"), ("b.jsonl.gz", 2, ""), ("b.jsonl.gz", 3, "y3")}
    got = {(r.file_path.rsplit("/", 1)[-1], r.line_no, r.value) for r in read_work_files(spark, src).collect()}
    assert got == want


def test_lines_do_not_depend_on_blocks(scratch):
    """Blocks end anywhere: inside a line, between carriage return and line feed, in a second gzip member."""
    from affil.sources.files import file_lines
    text = b"one\r\ntwo\n\n\xc3\xa9\xff\n" + b"long" * 50 + b"\n"
    path = os.path.join(scratch, "x.gz")
    for end, more in ((b"", []), (b"last", [b"last"])):
        with open(path, "wb") as f:
            f.write(gzip.compress(text) + gzip.compress(b"next\n" + end))
        want = [b"one", b"two", b"", b"\xc3\xa9\xff", b"long" * 50, b"next", *more]
        for size in (1, 2, 5, 7, 1000):
            batches = list(file_lines(path, lambda p: open(p, "rb"), size))
            rows = [(n, v) for b in batches for n, v in zip(b["line_no"].to_pylist(), b["value"].cast("binary").to_pylist())]
            assert rows == list(enumerate(want, 1))


def test_a_damaged_file_fails_the_job_unless_listed(spark, scratch):
    import pytest
    from affil.sources.files import read_work_files
    # Cut on purpose.
    packed = gzip.compress(b"".join(b"line %d\n" % i for i in range(50_000)))
    with open(os.path.join(scratch, "cut.jsonl.gz"), "wb") as f:
        f.write(packed[:-2000])
    with pytest.raises(Exception, match="is damaged"):
        read_work_files(spark, scratch).count()
    rows = read_work_files(spark, scratch, list_damaged=True)
    assert rows.where("error IS NOT NULL AND value IS NULL").count() == 1 and rows.where("error IS NULL").count() > 10_000


def test_lines_without_a_work_are_quarantined(spark, scratch):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(["", "{", "[1]", "{}", _work("10.1/a", "X"), _work("10.1/b")])],
                                  "file_path string, line_no bigint, value string")
    out = jobs.run_extract(spark, lines, os.path.join(scratch, "x"))
    bad = spark.read.parquet(out.quarantined)
    assert {(r.line_no, r.reason) for r in bad.collect()} == {(0, "blank"), (1, "malformed"), (2, "not_object"), (3, "no_doi")}
    assert [r.affiliation for r in jobs.read_relationships(spark, out).collect()] == ["X"]


def test_frequent_strings_are_dealt_over_tasks(spark):
    """A string with a third of all rows: same result as the plain join, and no task far above the others."""
    from affil.operators import reconcile
    rel = spark.range(30_000).selectExpr(
        "string(id) AS doi", "id % 7 AS author_idx", "'a' AS author_name", "0L AS affiliation_idx",
        "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 50 = 1 THEN 'No match' ELSE concat('s', id % 5000) END AS affiliation",
        "CAST(NULL AS string) AS existing_ror_id")
    current = spark.range(5000).selectExpr("concat('s', id) AS affiliation", "string(id) AS ror_id").union(
        spark.createDataFrame([("Hot", "r")], "affiliation string, ror_id string"))
    frequent = reconcile.frequent_strings(rel, share=0.01)
    assert {r.affiliation for r in frequent.collect()} == {"Hot", "No match"}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = reconcile.enriched_flat(rel, current, frequent=frequent)
        sizes = sorted(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect())
        assert got.exceptAll(reconcile.enriched_flat(rel, current)).isEmpty() and sum(sizes) == 30_000 - 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_delivered_files_must_be_gzip(spark, scratch):
    import pytest
    from affil.sources.files import read_work_files
    with pytest.raises(ValueError):
        read_work_files(spark, scratch, "*.jsonl")


def test_attempt_log_is_scanned_once_without_a_join(spark, data_dir):
    from affil.operators.lookup import attempt_outcomes
    plan = attempt_outcomes(spark.read.parquet(f"{data_dir}/lookup_attempts.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Join" not in plan and plan.count("Exchange") == 1
