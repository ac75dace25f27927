"""Streaming ingestion jobs. Each function starts and returns a streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.catalogue import genre_string, collect_tags
from tastemill.operators.parsing import (
    ITEM_LINE_FORMAT,
    RATING_LINE_FORMAT,
    TAG_LINE_FORMAT,
)
from tastemill.schemas import ITEM_FIELDS, USER_ITEM_KEY
from tastemill.scratch import materialise
from tastemill.sources.store import Append, Store
from tastemill.streaming.runner import start, start_upsert_stream

LIVE_RATINGS = "live_ratings"
LIVE_QUARANTINE = "live_quarantine"
LIVE_SEARCH_INDEX = "live_search_index"
LIVE_CURRENT_RATINGS = "live_current_ratings"


def load_ratings(
    rating_lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``live_ratings`` and malformed lines to ``live_quarantine``."""

    def build_changes(batch_df: DataFrame) -> dict[str, Append]:
        validated_df = materialise(RATING_LINE_FORMAT.verdicts(batch_df))
        return {
            LIVE_RATINGS: Append(RATING_LINE_FORMAT.accepted(validated_df)),
            LIVE_QUARANTINE: Append(RATING_LINE_FORMAT.rejected(validated_df)),
        }

    return start(LIVE_RATINGS, rating_lines, store, build_changes, every)


def keep_search_index(
    item_lines: DataFrame, tag_lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert one document per item into ``live_search_index`` from separate item and tag streams.

    The state for each item is its highest-numbered line and its set of tags, so arrival order
    doesn't matter. Tags that arrive early are held in state until their item arrives.
    """
    entries_df = ITEM_LINE_FORMAT.parse(item_lines).select(
        "item_id", F.struct("line_no", *ITEM_FIELDS).alias("entry")
    )
    documents_df = (
        entries_df.unionByName(
            TAG_LINE_FORMAT.parse(tag_lines).drop("line_no"), allowMissingColumns=True
        )
        .groupBy("item_id")
        .agg(F.max("entry").alias("entry"), collect_tags(F.col("tag")).alias("tags"))
        .filter(F.col("entry").isNotNull())
        .select(
            "item_id",
            *(f"entry.{field}" for field in ITEM_FIELDS),
            F.when(F.size("tags") > 0, genre_string(F.col("tags"))).alias("genre"),
        )
    )
    return start_upsert_stream(
        LIVE_SEARCH_INDEX, documents_df, ["item_id"], store, every
    )


def keep_current_ratings(
    ratings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating for each user-item pair into ``live_current_ratings``.

    Timestamp ties are broken by taking the highest rating.
    """
    latest_df = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max(F.struct("ts", "rating")).alias("newest")
    )
    current_df = latest_df.select(*USER_ITEM_KEY, "newest.rating", "newest.ts")
    return start_upsert_stream(
        LIVE_CURRENT_RATINGS, current_df, USER_ITEM_KEY, store, every
    )
