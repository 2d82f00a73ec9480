"""Structured Streaming jobs: the batch jobs' results kept up to date as
ledger rows, listing pages and crawl files arrive.

Each job runs a stream from a folder of arriving Parquet files to a table
under a state folder, with its checkpoint beside it, so a stopped job
resumes where it left off; the ``read_*`` function returns the table.
"""
