"""Column expressions used across the operators; all run in the JVM."""

from stowage.functions.csvline import fields, has_open_quote, raw_fields, unquote
from stowage.functions.digest import md5_hex, sha1_base32, warc_sha1
from stowage.functions.text import (
    as_long,
    as_non_negative_long,
    base_name,
    drop_trailing_cr,
    parent_name,
    strip,
    year_before_gz,
)

__all__ = [
    "as_long", "as_non_negative_long", "base_name", "drop_trailing_cr", "fields",
    "has_open_quote", "md5_hex", "parent_name", "raw_fields",
    "sha1_base32", "strip", "unquote", "warc_sha1", "year_before_gz",
]
