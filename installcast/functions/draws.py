"""Hash-based random sampling that is deterministic across task retries and clusters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, when, xxhash64

from installcast.functions.columns import named

# Maximum mean supported by `poisson`. For larger means, sum several samples.
MAX_POISSON_MEAN = 4.0

# Random bits per sample. Outcomes with a probability below 2^-53 cannot be sampled.
_UNIFORM_BITS = 53


def random_bits(columns: Sequence[str], seed: int) -> Column:
    """Return 64 pseudorandom bits that depend only on the seed and the column values."""
    # Spark's hash skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    hash_inputs = [
        expr for column in map(named, columns) for expr in (column, isnull(column))
    ]
    return xxhash64(lit(seed).cast("bigint"), *hash_inputs)


def poisson(bits: Column | str, mean: float) -> Column:
    """Generate a Poisson count from 64 random bits using inverse transform sampling."""
    uniform = _uniform(bits)
    thresholds = _poisson_cdf_thresholds(mean)
    sample = when(uniform < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        sample = sample.when(uniform < threshold, count)
    return sample.otherwise(len(thresholds))


def poisson_is_positive(bits: Column | str, mean: float) -> Column:
    """Check whether `poisson(bits, mean)` is positive using a single comparison."""
    return _uniform(bits) >= _poisson_cdf_thresholds(mean)[0]


def _uniform(bits: Column | str) -> Column:
    return shiftrightunsigned(bits, 64 - _UNIFORM_BITS)


def _poisson_cdf_thresholds(mean: float) -> list[int]:
    """Return the Poisson CDF at 0, 1, 2, ..., scaled to the `_uniform` range, up to its precision limit."""
    if not 0 <= mean <= MAX_POISSON_MEAN:
        raise ValueError(f"mean must lie from 0 to {MAX_POISSON_MEAN}, got {mean}")
    thresholds, pmf, cdf = [], math.exp(-mean), 0.0
    while pmf > 2.0**-_UNIFORM_BITS:
        cdf += pmf
        thresholds.append(math.ceil(cdf * 2**_UNIFORM_BITS))
        pmf *= mean / len(thresholds)
    return thresholds
