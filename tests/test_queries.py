"""Every named query against a row-by-row Python statement of its rules."""

import collections
import os

import pytest

import expected as X
from conftest import data_root, expected_rows, rows_of
from affil.plans import extract, lookup, matches, publish, reconcile, registry, streams

QUERIES = {
    "extract_relationships": extract.extract_relationships,
    "unique_affiliations": extract.unique_affiliations,
    "affiliation_fingerprints": extract.affiliation_fingerprints,
    "line_quarantine": extract.line_quarantine,
    "source_file_report": extract.source_file_report,
    "identifier_scheme_counts": extract.identifier_scheme_counts,
    "affiliation_shape_counts": extract.affiliation_shape_counts,
    "duplicate_deliveries": extract.duplicate_deliveries,
    "top_affiliations": extract.top_affiliations,
    "coverage_by_client": extract.coverage_by_client,
    "org_display_names": registry.org_display_names,
    "registry_validation": registry.registry_validation,
    "latest_match": matches.latest_match,
    "match_changes": matches.match_changes,
    "processed_fingerprints": matches.processed_fingerprints,
    "resume_pending": matches.resume_pending,
    "result_conflicts": matches.result_conflicts,
    "affiliation_lookup_status": matches.affiliation_lookup_status,
    "existing_assignments": reconcile.existing_assignments,
    "existing_aggregated": reconcile.existing_aggregated,
    "enriched_flat": reconcile.enriched_flat,
    "enriched_works": reconcile.enriched_works,
    "user_disagreements": reconcile.user_disagreements,
    "match_disagreements": reconcile.match_disagreements,
    "disagreements": reconcile.disagreements,
    "unknown_existing_ids": reconcile.unknown_existing_ids,
    "agreement_by_organisation": reconcile.agreement_by_organisation,
    "org_name_variants": reconcile.org_name_variants,
    "affiliation_variant_groups": reconcile.affiliation_variant_groups,
    "matches_to_retired_organisations": reconcile.matches_to_retired_organisations,
    "works_to_republish": reconcile.works_to_republish,
    "organisation_output": reconcile.organisation_output,
    "registry_name_match": reconcile.registry_name_match,
    "reconcile_summary": reconcile.reconcile_summary,
    "attempt_outcome": lookup.attempt_outcome,
    "chosen_organisation": lookup.chosen_organisation,
    "resolve_single": lookup.resolve_single,
    "resolve_with_fallback": lookup.resolve_with_fallback,
    "lookup_failures": lookup.lookup_failures,
    "lookup_rounds": lookup.lookup_rounds,
    "lookup_run_report": lookup.lookup_run_report,
    "stopped_run_redo": lookup.stopped_run_redo,
    "request_urls": lookup.request_urls,
    "lookup_job": lookup.lookup_job,
    "match_rate": publish.match_rate,
    "top_organisations": publish.top_organisations,
    "error_distribution": publish.error_distribution,
    "existing_stats": publish.existing_stats,
    "audit_rates": publish.audit_rates,
    "disagreements_by_type": publish.disagreements_by_type,
    "disagreement_patterns": publish.disagreement_patterns,
    "stream_extract_relationships": streams.stream_extract_relationships,
    "stream_new_affiliations": streams.stream_new_affiliations,
    "stream_current_relationships": streams.stream_current_relationships,
    "ingest_by_day": streams.ingest_by_day,
}

DATASETS = [d for d in os.environ.get("TEST_SCALES", "sf0.001,odd").split(",") if d]
_tables = {}


def tables(ds):
    if ds not in _tables:
        base = os.path.join(data_root(), ds)
        if not os.path.isdir(base):
            pytest.skip(f"no {ds} tables under TEST_DATA_DIR")
        _tables[ds] = X.Tables(base)
    return _tables[ds]


@pytest.mark.parametrize("ds", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_rules(spark, name, ds):
    t = tables(ds)
    got = rows_of(QUERIES[name](spark, t.base))
    want = expected_rows(X.EXPECTED[name](t))
    if got != want:
        g, w = collections.Counter(got), collections.Counter(want)
        extra = list((g - w).items())[:3]
        missing = list((w - g).items())[:3]
        pytest.fail(f"{name} on {ds}: {len(got)} rows vs {len(want)} expected\n"
                    f"unexpected: {extra}\nmissing: {missing}")


def _published_rows(t):
    return {
        "doi_author_affiliations": len(t.rel),
        "enriched_records": len(X.enriched_works(t)),
        "ror_matches": len(t.matched_lines),
        "ror_matches_failed": len(t.failed_lines),
        "unique_affiliations": len(X.unique_affiliations(t)),
        "existing_assignments": len(X.existing_assignments(t)),
        "existing_assignments_aggregated": len(t.agg),
        "disagreements": len(X.disagreements(t)),
    }


@pytest.mark.parametrize("ds", DATASETS)
def test_publishing_counts(spark, ds):
    t = tables(ds)
    want = _published_rows(t)
    inv = {r.dataset: r for r in publish.dataset_inventory(spark, t.base).collect()}
    assert {d: inv[d].records for d in want} == want
    assert inv["total"].records == sum(want.values())
    assert inv["total"].size_bytes == sum(inv[d].size_bytes for d in want)
    for r in inv.values():
        assert r.size_human.endswith((" B", " KB", " MB", " GB"))
    checks = publish.verify_counts(spark, t.base).collect()
    assert {r.dataset: (r.expected, r.actual, r.ok) for r in checks} == \
        {d: (n, n, True) for d, n in want.items()}
    shards = {r.dataset: (r.shards, r.records) for r in publish.publish_parquet(spark, t.base).collect()}
    assert shards == {d: (1, n) for d, n in want.items()}


@pytest.mark.parametrize("ds", DATASETS)
def test_published_columns(spark, ds):
    t = tables(ds)
    got = {(r.dataset, r.column_name): (r.data_type, r.records, r.filled)
           for r in publish.published_columns(spark, t.base).collect()}
    want = _published_rows(t)
    assert {d: {n for (e, _), (_, n, _) in got.items() if e == d} for d in want} == {d: {n} for d, n in want.items()}
    strings = sum(r["affiliation"] is not None for r in t.matched_lines)
    assert got["ror_matches", "affiliation_hash"] == ("string", len(t.matched_lines), strings)
    assert {c for d, c in got if d == "ror_matches_failed"} == {"affiliation", "affiliation_hash", "error"}
    assert {c for d, c in got if d == "unique_affiliations"} == {"affiliation"}
    given = sum(r["existing_ror_id"] is not None for r in t.rel)
    assert got["doi_author_affiliations", "existing_ror_id"] == ("string", len(t.rel), given)
    assert got["existing_assignments_aggregated", "count"][0] == "bigint"


def _small_tables(spark, folder, lines, failed=True):
    """Made-up tables: the given work lines, one match, one failure and one organisation."""
    spark.createDataFrame(lines, "file_path string, line_no bigint, value string").write.parquet(
        f"{folder}/work_lines.parquet")
    spark.createDataFrame([(1, 1, "Lab", "r1")], "run_id int, line_no bigint, affiliation string, ror_id string") \
        .write.parquet(f"{folder}/matched_lines.parquet")
    if failed:
        spark.createDataFrame([(1, 1, "Bad", "HTTP 404 Not Found")],
                              "run_id int, line_no bigint, affiliation string, error string") \
            .write.parquet(f"{folder}/failed_lines.parquet")
    spark.createDataFrame([("r1", [("Lab One", ["ror_display"], None)], "active", 1)],
                          "org_id string, names array<struct<value string, types array<string>, lang string>>, "
                          "status string, dump_seq bigint").write.parquet(f"{folder}/org_registry.parquet")


def test_publishing_without_work_lines_or_failures(spark, scratch):
    _small_tables(spark, scratch, [], failed=False)
    with pytest.warns(UserWarning, match="ror_matches_failed"):
        got = {(r.dataset, r.column_name): (r.records, r.filled)
               for r in publish.published_columns(spark, scratch).collect()}
    assert got["doi_author_affiliations", "doi"] == got["enriched_records", "creators"] == (0, 0)
    assert got["ror_matches", "affiliation_hash"] == (1, 1)
    assert not any(d == "ror_matches_failed" for d, _ in got)


def test_statistics_document_values(spark, scratch):
    given = '{"name":"Lab","affiliationIdentifier":"r2","affiliationIdentifierScheme":"ROR"}'
    work = '{"id":"10.5/1","attributes":{"creators":[{"name":"N","affiliation":["Lab","Other",%s]}]}}' % given
    _small_tables(spark, scratch, [("f", 1, work)])
    doc = publish.publish_statistics(spark, scratch).first()
    assert (doc.matches.match_lines, doc.matches.unique_affiliations) == (1, 2)
    assert {d.dataset: d.records for d in doc.datasets}["total"] == 3 + 1 + 1 + 1 + 2 + 1 + 1 + 1
    assert [(o.ror_id, o["count"]) for o in doc.top_organisations] == [("r1", 1)]
    assert [e.label for e in doc.top_errors] == ["HTTP 404 Not Found"]
    assert [(d.type, d["count"]) for d in doc.disagreements_by_type] == [("match", 1)]


@pytest.mark.parametrize("name", ["source_file_report", "coverage_by_client", "extract_relationships",
                                  "matches_to_retired_organisations", "organisation_output",
                                  "works_to_republish"])
def test_work_lines_parsed_once(spark, name):
    """Queries that count lines and relationship rows parse each line once."""
    df = QUERIES[name](spark, tables("sf0.001").base)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("parseJson") == 1


def test_duplicate_deliveries_without_broadcast(spark, monkeypatch):
    """Beyond the broadcast bound the repeated digests are joined by shuffle; the result is the same."""
    import affil.session
    monkeypatch.setattr(affil.session, "BROADCAST_LIMIT_BYTES", 0)
    t = tables("odd")
    assert rows_of(extract.duplicate_deliveries(spark, t.base)) == \
        expected_rows(X.duplicate_deliveries(t))
