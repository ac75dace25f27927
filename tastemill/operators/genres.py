"""Match items to genres and build genre charts and user profiles.

Genre names are matched as case-insensitive literal substrings, so ``Drama`` also matches
``Melodrama``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import score_or_null
from tastemill.operators import statistics
from tastemill.operators.catalogue import (
    TAG_SEPARATOR,
    UNTAGGED_GENRE,
    aggregate_tags,
    with_score,
)
from tastemill.operators.ranking import (
    order_by_score_desc,
    add_global_position,
    top_k_per_group,
)
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import (
    CHART_LENGTH,
    merge_totals,
    mean_from_totals,
    compute_totals,
)
from tastemill.schemas import USER_ITEM_KEY
from tastemill.scratch import materialise
from tastemill.session import estimate_task_count

CHART_PRIOR_WEIGHT = 25

_ANCHOR_LENGTH = 3


class GenreMatcher:
    """Substring matcher for the names in a ``genres`` table of any size.

    Candidates are generated by joining each name's prefix to the text's character n-grams of the
    same length, then verified against the full name.
    """

    def __init__(self, genres: DataFrame):
        self._names = genres.select("genre", F.lower("genre").alias("needle"))
        self._anchor_length, self.spans_tags, self.matches_untagged = self._names.agg(
            F.least(F.min(F.length("needle")), F.lit(_ANCHOR_LENGTH)),
            F.bool_or(F.col("needle").contains(TAG_SEPARATOR)),
            F.bool_or(F.lit(UNTAGGED_GENRE).contains(F.col("needle"))),
        ).first()

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return distinct (``item_id``, ``genre``) pairs where ``text`` contains the genre name."""
        ngrams = F.regexp_extract_all(
            "text", F.lit(f"(?s)(?=(.{{{self._anchor_length}}}))")
        )
        texts = texts.select("item_id", F.lower("text").alias("text"))
        text_ngrams = texts.withColumn("anchor", F.explode(F.array_distinct(ngrams)))
        name_prefixes = self._names.withColumn(
            "anchor", F.left("needle", F.lit(self._anchor_length))
        )
        matched = skew_join(text_ngrams, name_prefixes, "anchor").filter(
            "contains(text, needle)"
        )
        return matched.select("item_id", "genre").distinct()


def genre_members(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Return (``item_id``, ``genre``) pairs where one of the item's tags contains the name."""
    return GenreMatcher(genres).matches(tags.selectExpr("item_id", "tag AS text"))


def chart_entries(
    catalogue: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return chart candidates: ``item_id``, ``genre`` and the catalogue row count ``n_entries``.

    The genre name must occur in the item's genre string. Only names containing the separator can
    span two tags, so if there are none, tags are searched directly without building the strings.
    """
    matcher = GenreMatcher(genres)
    entry_counts = catalogue.groupBy("item_id").agg(F.count("*").alias("n_entries"))
    if matcher.spans_tags:
        texts = aggregate_tags(tags).selectExpr("item_id", "genre AS text")
    else:
        texts = tags.selectExpr("item_id", "coalesce(tag, '') AS text")
    if matcher.matches_untagged:
        untagged = entry_counts.join(
            tags.select("item_id").distinct(), "item_id", "left_anti"
        )
        texts = texts.union(untagged.select("item_id", F.lit(UNTAGGED_GENRE)))
    return matcher.matches(texts).join(entry_counts, "item_id")


def genre_charts(
    entries: DataFrame, means: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` :func:`chart_entries` per genre, ranked by ``avg`` in ``means``.

    An item with duplicate catalogue rows is ranked once per row.
    """
    explode_expr = (
        f"explode(array_repeat(item_id, int(least(n_entries, {k})))) AS item_id"
    )
    candidates = with_score(entries, means).selectExpr("genre", explode_expr, "score")
    charts = top_k_per_group(
        candidates, ["genre"], order_by_score_desc("score", "item_id"), k
    )
    return charts.select("genre", "rank", "item_id", "score")


def compare_unscored_handling(
    entries: DataFrame, ratings: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Compare charts that count the watched-only sentinel as -1 with charts that exclude it.

    Returns one row per genre and item in either chart, ignoring duplicate catalogue rows. Rank
    and score are null for a chart that does not include the item.
    """
    unique_entries = entries.withColumn("n_entries", F.lit(1))
    means = ratings.groupBy("item_id").agg(
        F.avg("rating").alias("with_mark"), F.avg(score_or_null()).alias("without_mark")
    )
    means = materialise(means)

    def build_chart(variant: str) -> DataFrame:
        ranked = genre_charts(
            unique_entries, means.withColumnRenamed(variant, "avg"), k
        )
        return ranked.toDF("genre", f"rank_{variant}", "item_id", f"score_{variant}")

    return build_chart("with_mark").join(
        build_chart("without_mark"), ["genre", "item_id"], "full"
    )


def audit_genre_names(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Count the items that each genre name matches as a substring and as a whole tag.

    A name with no matches is probably misspelt. Few whole-tag matches mean its chart is driven by
    longer words, such as ``War`` matching ``Dwarves``.
    """
    substring_counts = (
        genre_members(tags, genres).groupBy("genre").agg(F.count("*").alias("n_items"))
    )
    exact_counts = (
        normalise_tags(tags).groupBy("tag").agg(F.count("*").alias("n_whole_tag"))
    )
    return (
        genres.selectExpr("genre", "lower(genre) AS tag")
        .join(substring_counts, "genre", "left")
        .join(exact_counts, "tag", "left")
        .select("genre", "n_items", "n_whole_tag")
        .fillna(0)
    )


def _filter_to_catalogue(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    return items.join(catalogue.select("item_id").distinct(), "item_id")


def weighted_genre_charts(
    item_genres: DataFrame,
    catalogue: DataFrame,
    ratings: DataFrame,
    k: int = CHART_LENGTH,
    prior_weight: float = CHART_PRIOR_WEIGHT,
) -> DataFrame:
    """Build genre charts by Bayesian average, so a single score of 10 doesn't top a chart."""
    scores = _filter_to_catalogue(
        statistics.compute_damped_mean_score(ratings, prior_weight), catalogue
    )
    order_by = order_by_score_desc("score", "item_id", rounded=True)
    charts = top_k_per_group(
        item_genres.join(scores, "item_id"), ["genre"], order_by, k
    )
    return charts.select("genre", "rank", "item_id", "n_scores", "score")


def normalise_tags(tags: DataFrame) -> DataFrame:
    """Lowercase and deduplicate each item's tags, dropping null and empty values."""
    return (
        tags.filter("tag <> ''").selectExpr("item_id", "lower(tag) AS tag").distinct()
    )


def tag_charts(
    tags: DataFrame, catalogue: DataFrame, ratings: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` catalogue items by mean score for each whole tag, ignoring case."""
    scores = _filter_to_catalogue(statistics.compute_mean_score(ratings), catalogue)
    candidates = skew_join(
        normalise_tags(tags), scores.withColumnRenamed("avg", "score"), "item_id"
    )
    charts = top_k_per_group(
        candidates, ["tag"], order_by_score_desc("score", "item_id"), k
    )
    return charts.select("tag", "rank", "item_id", "score")


def _monthly_distinct_users(
    item_genres: DataFrame, dated_ratings: DataFrame, num_partitions: int
) -> DataFrame:
    """Count distinct users (``n_users``) per ``genre_no`` and ``yearmonth``.

    Each item's genres are encoded as bitmasks, 64 genres per ``word``, and ORed per user and month
    before counting. This avoids duplicating a hot item's ratings for each of its genres.

    A shuffle hash join avoids sorting the ratings. Ratings of a few items rarely share a user and
    month, so partial aggregation gains little and rows are repartitioned before grouping.
    """
    masks = item_genres.groupBy("item_id", F.expr("genre_no >> 6").alias("word")).agg(
        F.expr("bit_or(1L << (genre_no & 63))").alias("mask")
    )
    return (
        skew_join(dated_ratings, masks.hint("shuffle_hash"), "item_id")
        .repartition(num_partitions, "user_id", "yearmonth")
        .groupBy("user_id", "yearmonth", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .selectExpr("yearmonth", "word", "mask", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask, bit) = 1")
        .groupBy(F.expr("word * 64 + bit").alias("genre_no"), "yearmonth")
        .agg(F.count("*").alias("n_users"))
    )


def monthly_genre_popularity(item_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the row count, exact distinct user count and mean rating per genre and month."""
    item_genres = materialise(item_genres)
    genre_ids = add_global_position(
        item_genres.select("genre").distinct(), [F.asc("genre")]
    )
    item_genres = skew_join(
        item_genres, genre_ids.selectExpr("genre", "int(position) AS genre_no"), "genre"
    )
    dated_ratings = statistics.with_month(ratings.filter("ts IS NOT NULL"))
    monthly_totals = compute_totals(dated_ratings, ["item_id", "yearmonth"]).join(
        item_genres, "item_id"
    )
    user_counts = _monthly_distinct_users(
        item_genres,
        dated_ratings,
        estimate_task_count(ratings.sparkSession, ratings.count()),
    )
    return (
        merge_totals(monthly_totals, ["genre", "genre_no", "yearmonth"])
        .join(user_counts, ["genre_no", "yearmonth"])
        .select(
            "genre", "yearmonth", "count", "n_users", mean_from_totals().alias("avg")
        )
    )


def build_user_genre_profiles(item_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each user's item count, ``share`` of seen items and mean score per genre."""
    user_item_totals = compute_totals(
        ratings.withColumn("rating", score_or_null()), USER_ITEM_KEY
    )
    genres_by_item = item_genres.groupBy("item_id").agg(
        F.collect_list("genre").alias("genres")
    )
    # Also count every item under a null genre to get the user's total in the same pass.
    genre_or_null = F.expr("explode(array_append(coalesce(genres, array()), NULL))")
    genre_totals = merge_totals(
        skew_join(user_item_totals, genres_by_item, "item_id", how="left").withColumn(
            "genre", genre_or_null
        ),
        ["user_id", "genre"],
        F.count("*").alias("n_items"),
    )
    share = F.col("n_items") / F.max("n_items").over(Window.partitionBy("user_id"))
    return genre_totals.select(
        "user_id",
        "genre",
        "n_items",
        share.alias("share"),
        mean_from_totals().alias("avg"),
    ).filter("genre IS NOT NULL")
