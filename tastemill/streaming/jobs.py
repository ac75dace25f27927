"""Start streaming jobs by name, using paths instead of DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill import schemas
from tastemill.models.factors import FactorModel
from tastemill.operators.genres import chart_entries
from tastemill.scratch import materialise
from tastemill.sources.store import Store
from tastemill.sources.tables import Tables
from tastemill.streaming import ingest, personal, statistics
from tastemill.streaming.runner import read_parquet_stream
from tastemill.vectors.similarity import NeighbourGraph
from tastemill.vectors.tiles import Vectors


def static_chart_entries(tables: Tables) -> DataFrame:
    """Compute the candidate items for each genre chart once, for reuse across micro-batches."""
    return materialise(chart_entries(tables.catalogue, tables.item_tags, tables.genres))


def static_neighbours(tables: Tables) -> NeighbourGraph:
    """Build the item similarity graph once, for reuse across micro-batches."""
    return NeighbourGraph.of(Vectors.of(tables.item_vectors, schemas.ITEM))


def trained_model(tables: Tables) -> FactorModel:
    """Load the stored factor model as the starting point for incremental training."""
    return FactorModel.of(tables.user_vectors, tables.item_vectors)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's start function, input subfolders and optional static input loader."""

    start: Callable[..., StreamingQuery]
    feeds: tuple[str, ...] = ("ratings",)
    static: Callable[[Tables], object] | None = None


STREAMS = {
    "load-ratings": StreamJob(ingest.load_ratings, ("rating_lines",)),
    "search-index": StreamJob(ingest.keep_search_index, ("item_lines", "tag_lines")),
    "current-ratings": StreamJob(ingest.keep_current_ratings),
    "item-statistics": StreamJob(statistics.keep_item_statistics),
    "monthly-popularity": StreamJob(statistics.keep_monthly_popularity),
    "trending": StreamJob(statistics.keep_trending),
    "genre-charts": StreamJob(
        statistics.keep_genre_charts, static=static_chart_entries
    ),
    "recent-items": StreamJob(personal.keep_recent_items),
    "liked-recs": StreamJob(personal.keep_liked_recs, static=static_neighbours),
    "model": StreamJob(personal.keep_model, static=trained_model),
}


def start_stream(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    static_path: str | None = None,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start one of :data:`STREAMS`, or resume it from its checkpoint.

    Parquet files arrive under ``input_path``: ratings in ``ratings``, and numbered lines in
    ``rating_lines``, ``item_lines`` and ``tag_lines``. Static tables are read from ``static_path``.
    """
    job = STREAMS[name]
    if job.static and static_path is None:
        raise ValueError(f"stream '{name}' needs a source of static tables")
    inputs = []
    for feed in job.feeds:
        schema = schemas.RATINGS if feed == "ratings" else schemas.LINES
        inputs.append(
            read_parquet_stream(spark, f"{input_path}/{feed}", schema, files_per_batch)
        )
    if job.static:
        inputs.append(job.static(Tables(spark, static_path)))
    return job.start(*inputs, store=Store(spark, output_path), every=trigger_interval)
