"""CSV field splitting for one text line, in the JVM.

The dialect is the common one: comma separator, fields optionally quoted
with '"', a quote inside a quoted field written as two quotes. As in the
usual lenient readers, text after a closing quote joins the field, a quote
inside an unquoted field is literal, and a quote left open runs to the end
of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a closed quoted part plus any tail, an
# open quoted part running to the end, or an unquoted run. The possessive
# quantifier stops backtracking from reading '""' as a closing quote.
_QUOTED_CLOSED = r'"(?:[^"]|"")*+"[^,]*'
_QUOTED_OPEN = r'"(?:[^"]|"")*+$'
_UNQUOTED = r'[^,"][^,]*|'
_FIELD = f",({_QUOTED_CLOSED}|{_QUOTED_OPEN}|{_UNQUOTED})"


def raw_fields(line: Column) -> Column:
    """The fields of ``line`` as written, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def has_open_quote(line: Column) -> Column:
    """True when a quoted field is not closed before the end of the line."""
    return F.exists(raw_fields(line), lambda f: f.rlike("^" + _QUOTED_OPEN))


def unquote(field: Column) -> Column:
    """The value of one raw field: quotes removed, doubled quotes undone."""
    inner = F.regexp_extract(field, r'^"((?:[^"]|"")*+)"?(.*)$', 1)
    tail = F.regexp_extract(field, r'^"(?:[^"]|"")*+"?(.*)$', 1)
    return F.when(
        field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    ).otherwise(field)


def fields(line: Column) -> Column:
    """The unquoted values of every field of ``line``."""
    return F.transform(raw_fields(line), unquote)
