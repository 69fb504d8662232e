"""Deterministic surrogate keys.

A key is the lowercase hex digest of the business key values, in order,
joined by ``||``. Null parts are skipped, as ``concat_ws`` does, so the key
of a row is stable across runs and sources without any lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*parts: Column | str, algorithm: str = "md5") -> Column:
    """Hash of the non-null parts joined by ``||``: MD5 by default, or SHA-256."""
    joined = F.concat_ws(KEY_SEPARATOR, *[F.col(p) if isinstance(p, str) else p for p in parts])
    if algorithm == "md5":
        return F.md5(joined)
    if algorithm == "sha256":
        return F.sha2(joined, 256)
    raise ValueError(f"unknown key algorithm: {algorithm}")
