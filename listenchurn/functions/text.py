"""String, integer and date expressions used to read raw log lines.

All are built-in Spark expressions, so they run inside whole-stage code
generation and are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by `strip`: the Unicode White_Space code points
# (U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) and the separators U+001C..U+001F.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\u001c\u001d\u001e\u001f"
)

# An integer field: an optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A file date: the first eight characters of the basename, yyyyMMdd.
FILE_DATE_PATTERN = r"^[0-9]{8}$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space and U+001C..U+001F."""
    return F.btrim(c, F.lit(STRIP_CHARS))


def parse_long(s: Column) -> Column:
    """A stripped field as a 64-bit integer, or NULL when it is not one."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def basename(url: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(url, "/", -1)


def file_date(url: Column) -> Column:
    """The real calendar date named by the first 8 characters of the basename."""
    head = F.substring(basename(url), 1, 8)
    # A cast of yyyy-MM-dd is several times faster than reading a date by a pattern.
    dashed = F.concat_ws("-", F.substring(head, 1, 4), F.substring(head, 5, 2), F.substring(head, 7, 2))
    return F.when(head.rlike(FILE_DATE_PATTERN), dashed.try_cast("date"))


def is_utf8(binary_line: Column) -> Column:
    """True when the bytes are valid UTF-8 (no overlong forms, surrogates or cut sequences)."""
    return F.is_valid_utf8(binary_line.cast("string"))
