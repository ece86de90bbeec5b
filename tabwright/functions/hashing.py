"""Deterministic pseudorandom numbers generated by hashing a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so a retried task or a rerun on
rewritten files produces the same values. Different salts give independent draws.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 52


def uniform(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Generate a uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}:{salt}"), *keys), 64 - MANTISSA_BITS
    )
    return (bits.cast("double") + 0.5) / float(2**MANTISSA_BITS)


def normal(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Generate a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(keys, f"{salt}:radius", seed)))
    return radius * F.cos(math.tau * uniform(keys, f"{salt}:angle", seed))


def bucket(keys: Sequence[str | Column], n_buckets: int | Column) -> Column:
    """Hash keys to evenly distributed bucket IDs from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int | Column) -> Column:
    """Replicate a row once for each bucket ID from 0 to ``n_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))
