"""Deterministic surrogate keys.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
changes with the partitioning, so ids are instead the first 60 bits of the
MD5 of the natural key.  The same key always gets the same id, so reloading a
batch or loading batches in another order reproduces the ids, and foreign keys
can be computed from the natural key without a lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator and NULL marker used when a key has several parts; both
# are control characters that do not occur in catalogue text.
KEY_SEPARATOR = "\u001f"
NULL_MARKER = "\u0000"


def key_text(*cols: Column | str) -> Column:
    """One string per key: parts cast to text, NULL marked, joined by a separator."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_MARKER)) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def surrogate_key(*cols: Column | str) -> Column:
    """60-bit non-negative id from the MD5 of the key parts."""
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")
