"""Matching web-API patterns in response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.catalog import API_PATTERNS

# Java regular expressions treat '\r', U+0085, U+2028 and U+2029 as line ends
# for '.', while the patterns mean "any character except '\n'".  UNIX_LINES
# mode ('(?d)') makes '\n' the only line end; without MULTILINE, '^' is the
# start of the whole body.
_UNIX_LINES = "(?d)"


def body_matches(body: Column | str, pattern: str) -> Column:
    """True when the body contains a match of ``pattern``; null bodies never match."""
    col = F.col(body) if isinstance(body, str) else body
    return F.coalesce(col.rlike(_UNIX_LINES + pattern), F.lit(False))


def pattern_flags(body: Column | str, patterns: list[tuple[str, str]] = API_PATTERNS) -> list[Column]:
    """One 0/1 column per pattern label, for summing."""
    return [body_matches(body, regex).cast("long").alias(label) for label, regex in patterns]
