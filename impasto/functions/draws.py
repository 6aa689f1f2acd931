"""Deterministic random values derived by hashing a row's key columns.

`rand()` depends on a row's position in its partition, so its output can change on retry or repartition.
Hashing the seed, purpose and key gives each row the same value wherever it is computed.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _hash(seed: int, purpose: str, key_cols: tuple[str, ...]) -> str:
    return f"xxhash64({int(seed)}L, {zlib.crc32(purpose.encode())}L, {', '.join(key_cols)})"


def random_key(seed: int, purpose: str, *key_cols: str) -> Column:
    """Return a random 64-bit value per key. Values for different purposes or seeds are independent."""
    return expr(_hash(seed, purpose, key_cols))


def random_below(bound: int, seed: int, purpose: str, *key_cols: str) -> Column:
    """Return a uniformly distributed bigint from 0 to `bound - 1` per key."""
    if bound < 1:
        raise ValueError(f"Cannot draw a {purpose} from {bound} choices")
    return expr(f"pmod({_hash(seed, purpose, key_cols)}, {int(bound)})")
