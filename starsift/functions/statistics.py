"""Statistical aggregates that return null instead of raising when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column

# Sketches retain 2**14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def varies(value: ColumnOrName) -> Column:
    """Check whether a column is non-constant. Floating-point error makes variance unreliable."""
    return F.min(value) < F.max(value)


def pearson_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        varies(x) & varies(y), F.try_divide(F.covar_pop(x, y), stddev_product)
    )


def distinct_sketch(value: ColumnOrName, bits: int = SKETCH_BITS) -> Column:
    """Build a theta sketch of the distinct non-null values.

    The sketch retains every hash until it reaches capacity, so counts up to ``2**bits`` are exact.
    """
    value = column(value)
    return F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), bits)


def estimate_distinct_count(sketches: ColumnOrName) -> Column:
    """Estimate the distinct count from the union of ``distinct_sketch`` results."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_BITS))
