"""Hashes that take the place of random numbers, so that a retried task repeats its choices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(seed: Column | int, *values: Column | str) -> Column:
    """A uniform integer below ``HASH_RANGE``.

    It is the first eight hex digits of the MD5 of ``seed:value:value``, which any other system
    can compute too.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *values))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket(n_buckets: Column | int, *values: Column | str) -> Column:
    """Spread values evenly over the buckets 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*values), F.lit(n_buckets)).cast("int")
