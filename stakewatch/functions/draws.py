"""Deterministic pseudorandom values derived from a seed and a row id.

``rand(seed)`` depends on the partitioning, so its results differ between clusters and can change
when a failed task is retried.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def random_int(upper_bound: int, seed: int, row_id: Column | str = "id") -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return pmod(xxhash64(lit(seed).cast("long"), row_id), lit(upper_bound))


def random_uniform(seed: int, row_id: Column | str = "id") -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_int(2**53, seed, row_id) / float(2**53)
