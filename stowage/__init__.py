"""stowage: Spark jobs for large file archives and web-crawl WARC files.

The library turns object listings, FTP directory listings, index CSV files,
chunk manifests, transfer ledgers, whole archive files and WARC crawl files
into typed DataFrames, and builds on them the jobs an archive team runs:
integrity reconciliation of two copies, batching files into transfer chunks,
copying with checksum and error ledgers, retry planning and crawl analytics.

Every operator is a function from DataFrame(s) to a DataFrame, planned by
Catalyst. Named jobs that read a folder of tables live in ``stowage.plans``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
