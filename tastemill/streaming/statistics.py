"""Streaming jobs that update counts, means and charts. Each starts and returns its query."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.dates import epoch_day
from tastemill.operators.genres import genre_charts
from tastemill.operators.ranking import order_by_score_desc, top_k_per_group
from tastemill.operators.statistics import (
    CHART_LENGTH,
    merge_totals,
    mean_from_totals,
    compute_monthly_popularity,
    compute_totals,
)
from tastemill.scratch import materialise
from tastemill.sources.store import TableChange, Replace, Store, Upsert
from tastemill.streaming.runner import start, start_upsert_stream, union_with_stored

LIVE_ITEM_STATISTICS = "live_item_statistics"
LIVE_MONTHLY_POPULARITY = "live_monthly_popularity"
LIVE_GENRE_CHARTS = "live_genre_charts"
LIVE_TRENDING = "live_trending"
TREND_DAYS = 7

_CHART_TOTALS = "live_genre_charts_totals"
_DAILY_COUNTS = "live_trending_counts"


def keep_item_statistics(
    ratings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's ``count`` and mean rating ``avg`` in ``live_item_statistics``."""
    item_stats = compute_totals(ratings, ["item_id"]).select(
        "item_id", "count", mean_from_totals().alias("avg")
    )
    return start_upsert_stream(
        LIVE_ITEM_STATISTICS, item_stats, ["item_id"], store, every
    )


def keep_monthly_popularity(
    ratings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the counts in ``live_monthly_popularity``; a late rating corrects its own month."""
    counts = compute_monthly_popularity(ratings)
    return start_upsert_stream(
        LIVE_MONTHLY_POPULARITY, counts, ["item_id", "yearmonth"], store, every
    )


def keep_genre_charts(
    ratings: DataFrame,
    entries: DataFrame,
    store: Store,
    every: str | None = None,
    k: int = CHART_LENGTH,
) -> StreamingQuery:
    """Maintain the top ``k`` of each genre's static chart ``entries`` in ``live_genre_charts``.

    A mean can fall as well as rise, so any item may re-enter a chart. Every batch therefore
    re-ranks all entries from running totals per item; earlier ratings are never reread.
    """

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        batch_totals = compute_totals(batch, ["item_id"]).withColumn(
            "touched", F.lit(True)
        )
        is_touched = F.bool_or("touched").alias("touched")
        totals = merge_totals(
            union_with_stored(store, _CHART_TOTALS, batch_totals),
            ["item_id"],
            is_touched,
        )
        totals = materialise(totals)
        means = totals.withColumn("avg", mean_from_totals())
        return {
            _CHART_TOTALS: Upsert(
                totals.filter("touched").drop("touched"), ["item_id"]
            ),
            LIVE_GENRE_CHARTS: Replace(genre_charts(entries, means, k)),
        }

    return start(LIVE_GENRE_CHARTS, ratings, store, compute_changes, every)


def _build_in_predicate(column: str, days: set[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(days)))})" if days else "false"


def _compute_rolling_counts(daily_counts: DataFrame, days: int) -> DataFrame:
    """Return each item's non-zero ``count`` per rolling window of ``days`` ending on ``last_day``.

    Window end dates are grouped into periods of ``days`` and aggregated together. A daily count
    contributes to at most two periods, so it is shuffled at most twice rather than once per window.
    """
    periods_expr = f"explode(sequence(floor(day / {days}), ceil(day / {days})))"
    sum_exprs = ", ".join(
        f"sum(if(period * {days} + {offset} - day BETWEEN 0 AND {days - 1}, count, 0))"
        for offset in range(days)
    )
    return (
        daily_counts.withColumn("period", F.expr(periods_expr))
        .groupBy("period", "item_id")
        .agg(F.expr(f"array({sum_exprs}) AS counts"))
        .selectExpr("period", "item_id", "posexplode(counts) AS (at, count)")
        .filter("count > 0")
        .selectExpr(f"int(period * {days} + at) AS last_day", "item_id", "count")
    )


def _contenders(rolling_counts: DataFrame, charts: DataFrame, k: int) -> DataFrame:
    """Filter out counts below the count at rank ``k`` in the same day's stored chart.

    There are fewer than 50,000 days, so the thresholds are small enough to broadcast.
    """
    kth_entries = charts.filter(f"rank = {k}")
    thresholds = kth_entries.selectExpr(
        "unix_date(chart_day) AS last_day", "count AS bar"
    )
    return rolling_counts.join(F.broadcast(thresholds), "last_day", "left").filter(
        "count >= coalesce(bar, 0)"
    )


def keep_trending(
    ratings: DataFrame,
    store: Store,
    every: str | None = None,
    k: int = CHART_LENGTH,
    days: int = TREND_DAYS,
) -> StreamingQuery:
    """Maintain the most rated items per rolling window of ``days`` in ``live_trending``.

    Each window ends on its ``chart_day``. Batches increment a table of counts per day and item.
    Only charts whose window overlaps the batch are recomputed, and only their days are read from
    that table. Counts never decrease, so no chart rows need to be deleted, and counts below a
    chart's lowest entry can be pruned before sorting.
    """

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        timestamped = batch.filter("ts IS NOT NULL")
        batch_counts = materialise(
            timestamped.groupBy(epoch_day(F.col("ts")).alias("day"), "item_id").count()
        )
        # 32-bit epoch seconds span fewer than 50,000 days, which bounds the size of this collect.
        batch_days = {
            row.day for row in batch_counts.select("day").distinct().collect()
        }
        chart_days = {day + offset for day in batch_days for offset in range(days)}
        input_days = {day - offset for day in chart_days for offset in range(days)}
        input_days_df = store.spark.createDataFrame(
            pa.table({"day": pa.array(input_days, pa.int32())})
        )
        daily_counts = union_with_stored(
            store, _DAILY_COUNTS, batch_counts, input_days_df
        ).groupBy("day", "item_id")
        daily_counts = materialise(daily_counts.agg(F.sum("count").alias("count")))
        rolling_counts = _compute_rolling_counts(daily_counts, days).filter(
            _build_in_predicate("last_day", chart_days)
        )
        if LIVE_TRENDING in store.tables():
            rolling_counts = _contenders(rolling_counts, store.read(LIVE_TRENDING), k)
        charts = top_k_per_group(
            rolling_counts, ["last_day"], order_by_score_desc("count", "item_id"), k
        ).selectExpr(
            "date_from_unix_date(last_day) AS chart_day", "rank", "item_id", "count"
        )
        return {
            _DAILY_COUNTS: Upsert(
                daily_counts.filter(_build_in_predicate("day", batch_days)),
                ["day", "item_id"],
            ),
            LIVE_TRENDING: Upsert(charts, ["chart_day", "rank"]),
        }

    return start(LIVE_TRENDING, ratings, store, compute_changes, every)
