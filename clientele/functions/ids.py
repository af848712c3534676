"""Deterministic identifiers.

Ledger rows and outbox messages get ids hashed from the run id and a
natural key, so a retried write produces the same ids and can drop the
copies it already wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u001f"


def stable_id(*parts: Column | str, length: int = 24) -> Column:
    """Hex id of ``length`` digits from SHA-256 over the parts (NULL-safe)."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    cols = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws(_SEP, *cols), 256), 1, length)


def stable_id_value(*parts: str | None, length: int = 24) -> str:
    """The value ``stable_id`` computes for literal parts, known on the driver.

    Lets a writer filter existing rows by a run's ids with a predicate the
    Parquet scan can push down.
    """
    text = _SEP.join("\u0000" if p is None else str(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:length]
