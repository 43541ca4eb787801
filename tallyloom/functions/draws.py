"""Deterministic pseudorandom numbers, generated by hashing a row's key.

Unlike ``rand()``, the values do not depend on row order or partitioning, so a task that is retried
after an executor failure produces the same numbers. The hash is salted with ``purpose``, so values
generated for different purposes are independent, even with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
RANDOM_BITS = 64


def random_int64(key: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed signed 64-bit integer for each value of ``key``."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), key)


def random_uniform(key: str, seed: int, purpose: str, bound: float) -> Column:
    """Return a uniformly distributed number from ``-bound`` to ``bound`` for each value of ``key``."""
    return random_int64(key, seed, purpose) * (bound / 2.0 ** (RANDOM_BITS - 1))
