"""Row identifiers.

New rows get an id derived from their natural key by SHA-256, written in
UUID text form. Reruns of a job on the same inputs therefore produce the
same ids, which keeps every write idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column | str) -> Column:
    """A UUID-shaped id from the SHA-256 of the given key columns."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("\u0000")).cast("string")
            for p in parts]
    h = F.sha2(F.concat_ws("\u001f", *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
