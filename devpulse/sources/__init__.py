"""Readers for the raw exports: Parquet tables, JSON Lines text and JSON array files."""

from devpulse.sources.exports import (
    read_issues,
    read_json_lines,
    read_pr_reviews,
    read_pull_requests,
    table_path,
)
from devpulse.sources.json_files import read_json_records

__all__ = [
    "read_issues",
    "read_json_lines",
    "read_json_records",
    "read_pr_reviews",
    "read_pull_requests",
    "table_path",
]
