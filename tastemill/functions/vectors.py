"""Row-wise vector arithmetic on ``array<double>`` columns.

For many-to-many vector comparisons, see :mod:`tastemill.vectors.search`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity, or null for a zero vector so threshold filters exclude it."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance."""
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def is_nonzero(vector: Column) -> Column:
    """Return whether the vector has at least one nonzero component."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
