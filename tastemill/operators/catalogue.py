"""Enrich the item catalogue with tags and rating statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill import schemas
from tastemill.functions.text import cast_if_matches
from tastemill.operators.ranking import deduplicate_by_key
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import compute_mean_rating, compute_mean_score

TAG_SEPARATOR = "|"

# Chart defaults for items with no tags and items with no ratings.
UNTAGGED_GENRE = "null"
UNRATED_SCORE = 0.0

_COUNT_PATTERN = "[0-9]{1,18}"
_SCORE_PATTERN = r"[0-9]{1,18}(?:\.[0-9]+)?"


def collect_tags(tag: Column) -> Column:
    """Collect distinct non-null tags into an array sorted by code point."""
    return F.sort_array(F.collect_set(tag))


def genre_string(tags: Column) -> Column:
    """Concatenate an array of tags into a string delimited by ``TAG_SEPARATOR``."""
    return F.array_join(tags, TAG_SEPARATOR)


def aggregate_tags(tags: DataFrame) -> DataFrame:
    """Aggregate each item's tags into a ``genre`` string and a ``tags`` array.

    Tags are deduplicated before the shuffle, so a group is never larger than its output row.
    """
    tag_arrays = tags.groupBy("item_id").agg(collect_tags(F.col("tag")).alias("tags"))
    return tag_arrays.select(
        "item_id", genre_string(F.col("tags")).alias("genre"), "tags"
    )


def with_genre(items: DataFrame, tags: DataFrame) -> DataFrame:
    """Select the catalogue columns of ``items`` and add ``genre`` (null for untagged items)."""
    genres = aggregate_tags(tags).select("item_id", "genre")
    return skew_join(
        items.select(*schemas.CATALOGUE.names), genres, "item_id", how="left"
    )


def with_score(items: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``avg`` from ``means`` as ``score``. The default of 0.0 outranks negative means."""
    scored = skew_join(items, means.select("item_id", "avg"), "item_id", how="left")
    return scored.withColumn("score", F.coalesce("avg", F.lit(UNRATED_SCORE))).drop(
        "avg"
    )


def enrich_catalogue(
    catalogue: DataFrame, tags: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add the ``genre`` and ``score`` used by the charts to every catalogue row."""
    tagged = with_genre(catalogue, tags).fillna({"genre": UNTAGGED_GENRE})
    return with_score(tagged, compute_mean_rating(ratings))


def get_latest_entries(parsed_items: DataFrame) -> DataFrame:
    """Deduplicate parsed items by ``item_id``, keeping the row with the highest ``line_no``."""
    latest = deduplicate_by_key(parsed_items, ["item_id"], [F.desc("line_no")])
    return latest.select(*schemas.CATALOGUE.names)


def deduplicate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Deduplicate an unordered catalogue by ``item_id``, keeping the row that sorts first."""
    order_by = [F.asc_nulls_last(column) for column in schemas.ITEM_FIELDS]
    return deduplicate_by_key(
        catalogue.select(*schemas.CATALOGUE.names), ["item_id"], order_by
    )


def build_search_documents(parsed_items: DataFrame, tags: DataFrame) -> DataFrame:
    """Build one search index document per item, including its genre string."""
    return with_genre(get_latest_entries(parsed_items), tags)


def diff_genres(old_tags: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Return the ``added`` and ``removed`` tags and the new ``genre`` of each changed item.

    Tags are collected into arrays only for changed items.
    """
    tag, is_new, in_old, in_new = map(F.col, ("tag", "is_new", "in_old", "in_new"))
    tag_presence = (
        old_tags.select("item_id", "tag", F.lit(False).alias("is_new"))
        .unionByName(new_tags.select("item_id", "tag", F.lit(True).alias("is_new")))
        .filter(tag.isNotNull())
        .groupBy("item_id", "tag")
        .agg(F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"))
    )
    changed_items = tag_presence.filter(in_old != in_new).select("item_id").distinct()
    return (
        skew_join(tag_presence, changed_items, "item_id")
        .groupBy("item_id")
        .agg(
            collect_tags(F.when(~in_old, tag)).alias("added"),
            collect_tags(F.when(~in_new, tag)).alias("removed"),
            F.when(
                F.bool_or(in_new), genre_string(collect_tags(F.when(in_new, tag)))
            ).alias("genre"),
        )
    )


def score_gaps(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cast the catalogue's numeric strings and add ``gap``, the mean minus the published score."""
    metrics = catalogue.select(
        "item_id",
        cast_if_matches(F.col("episodes"), _COUNT_PATTERN, "bigint").alias("episodes"),
        cast_if_matches(F.col("members"), _COUNT_PATTERN, "bigint").alias("members"),
        cast_if_matches(F.col("rating"), _SCORE_PATTERN, "double").alias("published"),
    )
    means = compute_mean_score(ratings).select("item_id", "avg")
    joined = skew_join(metrics, means, "item_id", how="left")
    return joined.withColumn("gap", F.col("avg") - F.col("published"))
