"""Deterministic 64-bit keys for business keys and change detection.

Values are encoded null-safely (length prefix plus a null marker), so ``(1, null, 2)``
and ``(1, 2, null)`` never encode alike, and then hashed with the first 15 hex digits
of MD5, which fit a signed BIGINT. The same key gives the same value in any engine
that has MD5, which keeps warehouse tables comparable across tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
FIELD_SEP = "\u001f"


def _part(c) -> Column:
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit(NULL_MARKER))


def null_safe_encoding(*cols) -> Column:
    """One string that tells every value apart, null included."""
    return F.concat_ws(FIELD_SEP, *[_part(c) for c in cols])


def hash_key(*cols) -> Column:
    """64-bit hash of the null-safe encoding of ``cols``."""
    return F.conv(F.substring(F.md5(null_safe_encoding(*cols)), 1, 15), 16, 10).cast("bigint")
