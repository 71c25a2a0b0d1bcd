"""The staging surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key (the warehouse
# convention the key has to match).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts) -> Column:
    """Lowercase hex MD5 of the parts' text joined by ``-``; never NULL.

    Each part is cast to string and a NULL part is replaced by
    :data:`SURROGATE_NULL` before joining, so equal parts always give equal
    keys and the key itself is never NULL.
    """
    texts = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(SURROGATE_NULL))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *texts))
