"""Repeatable per-row random draws.

A draw is a hash of the seed, a salt naming the step, and the row's key, mapped
to [0, 1). It depends on nothing else, so the same seed keeps the same rows
whatever the partitioning, row order or executor losses, and rows sharing a
key share their fate. Each step uses its own salt: with a shared salt the rows
that survive rebalancing would all carry low draws and skew the split.

The hash is the first 32 bits of the MD5 of ``'<seed>:<salt>:<key>'``, which a
SQL engine with ``md5`` reproduces exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0

BALANCE_SALT = "balance"
SPLIT_SALT = "split"
CLASS_SAMPLE_SALT = "sample"


def uniform(seed: int, salt: str, key: Column | str) -> Column:
    """A deterministic draw in [0, 1) for each row's key."""
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:{salt}:"), col.cast("string")))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return top32 / F.lit(TWO_TO_32)


def uniform_sql(seed: int, salt: str, key: str = "row_id") -> str:
    """DuckDB text of the same draw, for checking results against SQL."""
    return (
        f"(('0x' || substr(md5('{int(seed)}:{salt}:' || {key}), 1, 8))::BIGINT / 4294967296e0)"
    )
