"""Readers for the job's inputs: the stored tables and the raw delivery files."""

from affil.sources.tables import read_table, TABLE_NAMES
from affil.sources.files import (
    read_work_files, read_relationship_lines, read_match_lines, read_failed_lines,
    read_registry_dump, read_unique_list, read_processed_list, read_jsonl_strict,
)

__all__ = [
    "read_table", "TABLE_NAMES", "read_work_files", "read_relationship_lines",
    "read_match_lines", "read_failed_lines", "read_registry_dump", "read_unique_list",
    "read_processed_list", "read_jsonl_strict",
]
