"""String expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space in Unicode-aware stripping (tab,
# no-break space, en/em spaces, line and paragraph separators, ideographic space,
# the ASCII information separators), derived from Python's ``str.isspace``.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``, non-ASCII written as \\uXXXX escapes."""
    out = []
    for ch in text:
        if ch in ("'", "\\") or not (32 <= ord(ch) < 127):
            if ord(ch) > 0xFFFF:
                hi, lo = divmod(ord(ch) - 0x10000, 0x400)
                out.append(f"\\u{0xD800 + hi:04X}\\u{0xDC00 + lo:04X}")
            else:
                out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalized_token(c: Column) -> Column:
    """Stripped and lower-cased text, the form used to recognise sentinel words."""
    return F.lower(strip_unicode(c))


def normalized_token_sql(column_sql: str) -> str:
    """SQL text of ``normalized_token`` for use inside a SQL statement."""
    return f"lower(btrim({column_sql}, {sql_string(WHITESPACE)}))"
