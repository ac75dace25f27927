"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    The optimiser inlines a column that is referenced only once, even into a lambda, where it
    would be recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the running totals of an integer array.

    Appending to an accumulator would copy it at every step. This scan doubles its stride instead
    (Hillis and Steele, 1986), which takes O(n log n) operations.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, values, add_shifted)

    return let(numbers.cast("array<long>"), scan)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability to log odds, clipping it to keep the result finite."""
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))
