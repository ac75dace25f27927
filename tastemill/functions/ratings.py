"""Constants and expressions for interpreting the ``rating`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCHED_ONLY = -1.0
MIN_SCORE = 1
MAX_SCORE = 10
LIKED_THRESHOLD = 8.0


def is_unscored() -> Column:
    """Return whether the user watched the item without scoring it."""
    return F.col("rating") == WATCHED_ONLY


def is_score() -> Column:
    """Return whether the rating is an actual score: neither null nor the watched-only sentinel."""
    return F.col("rating") != WATCHED_ONLY


def score_or_null() -> Column:
    """Return the rating if it is an actual score, otherwise null so that aggregates ignore it."""
    return F.when(is_score(), F.col("rating"))


def is_liked() -> Column:
    """Return whether the score is at least ``LIKED_THRESHOLD``."""
    return F.col("rating") >= LIKED_THRESHOLD
