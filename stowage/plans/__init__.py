"""Named jobs: each reads a folder of tables and returns its result table.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, so it can be scheduled as is or composed further.
"""
