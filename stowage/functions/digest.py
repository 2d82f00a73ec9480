"""Digest expressions: MD5 as hex and SHA-1 in the base32 form WARC uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# conv() writes base-32 digits with this alphabet ...
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
# ... and RFC 4648 base32 uses this one for the same 32 values.
_RFC4648_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def md5_hex(c: Column) -> Column:
    """Lower-case hex MD5 of binary bytes, or of the UTF-8 bytes of a string."""
    return F.md5(c)


def sha1_base32(c: Column) -> Column:
    """Upper-case RFC 4648 base32 of the SHA-1 of ``c`` (UTF-8 for strings).

    SHA-1 has 160 bits: eight groups of 20 bits, each five hex digits and
    exactly four base32 digits, so the conversion works group by group in
    the JVM with ``conv`` and ``translate`` and needs no Python.
    """
    hex_digest = F.sha1(c)
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 32), 4, "0")
        for i in range(8)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _RFC4648_BASE32)


def warc_sha1(c: Column) -> Column:
    """The WARC digest label 'sha1:' + base32 SHA-1."""
    return F.concat(F.lit("sha1:"), sha1_base32(c))
