"""Queries over the organisation registry dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affil.operators import registry
from affil.plans.common import table


def org_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per registry organisation id (latest record wins)."""
    return registry.display_names(table(spark, base_dir, "org_registry"))


def registry_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry records that are superseded or unusable for name lookup, with the first problem."""
    return registry.validation_problems(table(spark, base_dir, "org_registry"))


# The display-name query stated in plain SQL, over the table registered as org_registry.
ORG_DISPLAY_NAMES_SQL = """
WITH latest AS (
  SELECT org_id, arg_max(names, dump_seq) AS names FROM org_registry GROUP BY org_id
)
SELECT org_id AS ror_id,
       coalesce(list_filter(names, lambda n: list_contains(n.types, 'ror_display'))[1].value,
                names[1].value) AS ror_name
FROM latest WHERE len(names) > 0
"""

REGISTRY_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (dump_seq) dump_seq, org_id, names FROM org_registry),
m AS (SELECT org_id, max(dump_seq) AS top FROM r GROUP BY org_id)
SELECT dump_seq, org_id, problem FROM (
  SELECT r.dump_seq, r.org_id,
    CASE WHEN r.dump_seq < m.top THEN 'superseded'
         WHEN r.names IS NULL OR len(r.names) = 0 THEN 'no_names'
         WHEN NOT coalesce(list_bool_or([coalesce(list_contains(n.types, 'ror_display'), false)
                                         FOR n IN r.names]), false) THEN 'no_display'
         WHEN NOT starts_with(r.org_id, 'https://ror.org/0') THEN 'bad_id' END AS problem
  FROM r JOIN m USING (org_id)) WHERE problem IS NOT NULL
"""
