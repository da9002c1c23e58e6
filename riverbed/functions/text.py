"""String column expressions: splitting, tokenizing and prefix extraction.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_literal(sep) -> Column:
    """A regex that matches ``sep`` literally (``sep`` may be a column)."""
    sep = F.lit(sep) if isinstance(sep, str) else sep
    return F.concat(F.lit("\\Q"), sep, F.lit("\\E"))


def java_split(s, pattern) -> Column:
    """Split like ``java.lang.String.split``: trailing empty parts are dropped.

    Spark's ``split`` keeps trailing empty strings; Java's does not. The empty string
    gives ``['']`` and a string made only of separators gives ``[]``. ``pattern`` is a
    regex string or a regex column. The split runs once: its result is bound to a
    lambda variable instead of being referenced (and so re-evaluated) twice.
    """
    s = _col(s)
    split = F.split(s, pattern if isinstance(pattern, Column) else F.lit(pattern), -1)

    def trim_trailing(parts: Column) -> Column:
        last_kept = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
        return F.slice(parts, 1, last_kept)

    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .otherwise(F.get(F.transform(F.array(split), trim_trailing), 0))
    )


def split_literal(s, sep) -> Column:
    """Java-style split on a literal separator (string or column)."""
    return java_split(s, regex_literal(sep))


def whitespace_tokens(text) -> Column:
    """Lower-case and split at every single whitespace character (empty inner tokens stay)."""
    return java_split(F.lower(_col(text)), "\\s")


def space_tokens(text) -> Column:
    """Split on the single space character, Java style; case untouched."""
    return java_split(_col(text), " ")


def letter_tokens(text, min_len: int = 4) -> Column:
    """ASCII-letter words of at least ``min_len`` letters, lower-cased, in order."""
    cleaned = F.lower(F.regexp_replace(_col(text), "[^A-Za-z]", " "))
    return F.filter(F.split(cleaned, " +"), lambda t: F.length(t) >= min_len)


def prefix_before(s, sep: str = "-") -> Column:
    """Text before the first ``sep``, trimmed of spaces; the whole trimmed text without one."""
    return F.trim(F.substring_index(_col(s), sep, 1))
