"""Extraction rules on small made-up lines, including odd and malformed ones."""

import collections
import datetime
import json

import brute
from conftest import expected_rows, rows_of
from affil.functions.fingerprint import fingerprint_text
from affil.operators import extract

# Made-up work records for the test; names and ids are invented.
LINES = [
    # DOI in id, two creators, object and string affiliations, index gap from a number.
    json.dumps({"id": "10.1/a", "attributes": {"creators": [
        {"name": "Ann", "affiliation": [{"name": "Univ A"}, 5, "Univ B"]},
        {"name": "Bo", "affiliation": ["Univ A", {"name": "Lab", "affiliationIdentifier": "https://ror.org/0abc",
                                                  "affiliationIdentifierScheme": "ror"}]}]}}),
    # numeric id: DOI from attributes; creator without name still takes index 0.
    json.dumps({"id": 7, "attributes": {"doi": "10.1/b", "creators": [
        {"affiliation": ["skipped"]}, {"name": "", "affiliation": ["  ", ""]}]}}),
    # empty-string id is a DOI; scheme with trailing space is not ROR; GRID ignored.
    json.dumps({"id": "", "attributes": {"creators": [{"name": "C", "affiliation": [
        {"name": "X", "affiliationIdentifier": "g1", "affiliationIdentifierScheme": "ROR "},
        {"name": "Y", "affiliationIdentifier": "g2", "affiliationIdentifierScheme": "GRID"},
        {"name": "Z", "affiliationIdentifier": "", "affiliationIdentifierScheme": "Ror"},
        {"name": "W", "affiliationIdentifier": 12, "affiliationIdentifierScheme": "ROR"},
        {"name": 3}, None, [1], True]}]}}),
    # no DOI at all
    json.dumps({"id": None, "attributes": {"doi": 10, "creators": [{"name": "D", "affiliation": ["Q"]}]}}),
    # creators / affiliation not arrays; a non-object creator
    json.dumps({"id": "10.1/c", "attributes": {"creators": {"name": "E"}}}),
    json.dumps({"id": "10.1/d", "attributes": {"creators": ["str", {"name": "F", "affiliation": "Solo"},
                                                            {"name": "G", "affiliation": ["Ok"]}]}}),
    # duplicate key: the last value wins
    '{"id":"10.1/e","attributes":{"creators":[{"name":"H","affiliation":["first"],"affiliation":["second"]}]}}',
    # Unicode, CJK and case variants are kept exactly
    json.dumps({"id": "10.1/f", "attributes": {"creators": [{"name": "İ", "affiliation": [
        "Université de Paris", "東京大学", "MIT", "mit ", "MIT"]}]}}, ensure_ascii=False),
    "", "   ", "not json", '{"id": "10.1/g", "attributes": ', "[1,2]", "null", '"text"',
    '{"id":"10.1/h","attributes":{"creators":[{"name":"J","affiliation":["T"]}]}} trailing',
]


def lines_df(spark, values=LINES):
    ts = datetime.datetime(2025, 1, 1)
    rows = [("works/a.jsonl.gz", i + 1, v, "client", ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, value string, "
                                       "client_id string, landed_at timestamp")


def test_relationships_follow_rules(spark):
    got = rows_of(extract.relationships(lines_df(spark), keep=[]))
    want = expected_rows([r for v in LINES for r in brute.relationships(v)])
    assert got == want
    by = collections.defaultdict(list)
    for r in got:
        by[r[0]].append(r)
    assert [(r[1], r[3], r[4]) for r in sorted(by["10.1/a"])] == [
        (0, 0, "Univ A"), (0, 2, "Univ B"), (1, 0, "Univ A"), (1, 1, "Lab")]
    assert {r[4]: r[6] for r in by[""]} == {"X": None, "Y": None, "Z": "", "W": None}
    assert [(r[1], r[4]) for r in by["10.1/b"]] == [(1, "  ")]
    assert [r[4] for r in by["10.1/e"]] == ["second"]
    assert sorted(r[4] for r in by["10.1/f"]) == sorted(["Université de Paris", "東京大学", "MIT",
                                                          "mit ", "MIT"])
    assert "10.1/h" not in by and "10.1/c" not in by
    assert [r[4] for r in by["10.1/d"]] == ["Ok"]


def test_line_reasons(spark):
    got = {r.line_no: r.reason for r in extract.classify_lines(lines_df(spark)).collect()}
    want = {i + 1: brute.line_reason(v) for i, v in enumerate(LINES)}
    assert got == want
    assert want[9] == "blank" and want[11] == "malformed" and want[13] == "not_object"
    assert want[4] == "no_doi" and want[16] == "malformed"


def test_fingerprint_golden_values(spark):
    cases = {"": "2d06800538d394c2", "MIT": "57c3834cafabbb94",
             "University of Oxford": "46ea35d3d808b460", "Université de Paris": "22f50f64bb4cfbbc"}
    for text, h in cases.items():
        assert fingerprint_text(text) == h
    from affil.functions.fingerprint import fingerprint
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", fingerprint(F.col("s")).alias("h")).collect()}
    assert got == {**cases, None: None}
    assert all(len(h) == 16 and set(h) <= set("0123456789abcdef") for h in cases.values())


def test_one_parse_per_line(spark):
    df = extract.relationships(lines_df(spark), keep=["file_path"])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_fingerprint_runs_after_grouping(spark):
    """A join on the fingerprint must not push the Python function below the grouping."""
    from affil.operators import reconcile, registry
    reg = spark.createDataFrame([], "org_id string, names array<struct<value:string,types:array<string>,"
                                    "lang:string>>, dump_seq bigint")
    agg = reconcile.existing_aggregated(extract.relationships(lines_df(spark), keep=[], with_hash=False),
                                        registry.display_names(reg))
    cur = spark.createDataFrame([("Univ A", fingerprint_text("Univ A"), "r1")],
                                "affiliation string, affiliation_hash string, ror_id string")
    plan = reconcile.match_disagreements(agg, cur, registry.display_names(reg))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    below = text.split("Generate")[-1]
    assert "_fingerprint_batch" not in below


def test_a_line_is_one_json_value_and_nothing_else(spark):
    # Damaged lines made up for this test.
    from affil.operators import extract
    lines = {'{"id":"10/a"}': None, '{"id":"10/a"}{"id":"10/b"}': "malformed", '{"id":"10/a"} junk}': "malformed",
             '{"id":"10/a"},{"id":"10/b"}': "malformed", "12 34": "malformed", "[1] [2]": "malformed",
             "[1]": "not_object", "null": "not_object", " 　": "blank", "{}": "no_doi"}
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.value: r.reason for r in extract.classify_lines(df, keep=["value"]).collect()}
    assert got == lines
    works = {r.doi for r in extract.parse_works(df, keep=[]).collect()}
    assert works == {"10/a", None}


def test_long_lines_follow_the_same_rules(spark, monkeypatch):
    """With the limit at 0 every line is read field by field."""
    monkeypatch.setattr(extract, "LONG_LINE", 0)
    got = rows_of(extract.relationships(lines_df(spark), keep=[]))
    assert got == expected_rows([r for v in LINES for r in brute.relationships(v)])
    reasons = {r.line_no: r.reason for r in extract.classify_lines(lines_df(spark)).collect()}
    for i, v in enumerate(LINES):
        if v.startswith("{") and '"creators": {' not in v:
            assert reasons[i + 1] == brute.line_reason(v), v


def test_a_line_beyond_the_limit_of_one_value(spark, scratch):
    creators = ",".join(f'{{"name":"N{i}","affiliation":["{"U" * 14_000}{i % 10}"]}}' for i in range(10_000))
    with open(f"{scratch}/long.txt", "w") as f:
        f.write('{"id":"10.1/long","attributes":{"creators":[' + creators + "]}}\n{\n")
    lines = spark.read.text(scratch)
    assert lines.where("octet_length(value) > 128 * 1024 * 1024 AND try_parse_json(value) IS NULL").count() == 1
    rel = extract.relationships(lines, keep=[], with_hash=False)
    assert rel.count() == 10_000 and rel.select("affiliation").distinct().count() == 10
