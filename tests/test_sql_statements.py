"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from conftest import data_root, expected_rows, rows_of
from affil.plans import lookup, matches, publish, registry
from affil.sources.tables import TABLE_NAMES

CASES = {
    "org_display_names": (registry.org_display_names, registry.ORG_DISPLAY_NAMES_SQL),
    "registry_validation": (registry.registry_validation, registry.REGISTRY_VALIDATION_SQL),
    "match_changes": (matches.match_changes, matches.MATCH_CHANGES_SQL),
    "result_conflicts": (matches.result_conflicts, matches.RESULT_CONFLICTS_SQL),
    "lookup_run_report": (lookup.lookup_run_report, lookup.LOOKUP_RUN_REPORT_SQL),
    "stopped_run_redo": (lookup.stopped_run_redo, lookup.STOPPED_RUN_REDO_SQL),
    "top_organisations": (publish.top_organisations, publish.TOP_ORGANISATIONS_SQL),
    "error_distribution": (publish.error_distribution, publish.ERROR_DISTRIBUTION_SQL),
}


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql_statement(spark, name, ds):
    base = os.path.join(data_root(), ds)
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    fn, sql = CASES[name]
    want = expected_rows(con.execute(sql).fetchall())
    got = rows_of(fn(spark, base))
    assert got == want
