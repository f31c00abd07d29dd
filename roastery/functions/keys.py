"""Stable hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a NULL part, so (NULL, 1) and (1, NULL) hash differently.
NULL_PART = "_null_"


def surrogate_key(*cols: Column | str, separator: str = "-") -> Column:
    """Lower-case hex MD5 of the parts joined by ``separator``.

    Each part is cast to text (integers as plain decimal digits).  A NULL part
    is replaced by a sentinel, because ``concat_ws`` would skip it and make
    different keys collide.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws(separator, *parts))
