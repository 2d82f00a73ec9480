"""Sinks: CSV reports and indexes, JSON manifests and versioned tables."""

from stowage.sinks.files import (
    CSV_OPTIONS,
    commit_version,
    hadoop_fs,
    is_committed,
    latest_version,
    next_version,
    read_index_csv,
    read_manifests,
    write_index_csv,
    write_manifests,
    write_report_csv,
    write_version,
)

__all__ = [
    "CSV_OPTIONS", "commit_version", "hadoop_fs", "is_committed", "latest_version", "next_version",
    "read_index_csv", "read_manifests", "write_index_csv",
    "write_manifests", "write_report_csv", "write_version",
]
