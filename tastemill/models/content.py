"""Content-based vectors for cold-start items, estimated from their tags."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.genres import normalise_tags
from tastemill.operators.skew import skew_join
from tastemill.schemas import ITEM

TAG_PRIOR_WEIGHT = 5


def _mean_vector() -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector("features"))).alias(
        "features"
    )


def vectors_from_tags(
    item_vectors: DataFrame, tags: DataFrame, prior_weight: float = TAG_PRIOR_WEIGHT
) -> DataFrame:
    """Estimate ``features`` for items without a vector from the ``n_tags`` shared with known items.

    A tag's vector is the mean of its item vectors, shrunk towards the global mean by a pseudo-count
    of ``prior_weight``. A new item gets the mean of its tag vectors, so it can be recommended
    before it has any ratings. All means use partial aggregation before the shuffle.
    """
    tags = normalise_tags(tags)
    item_vectors = item_vectors.select(ITEM, "features")
    # Group by a constant so empty input yields no rows; an ungrouped summary would fail.
    prior = (
        item_vectors.groupBy(F.lit(True))
        .agg(_mean_vector())
        .select("features")
        .scalar()
    )
    per_tag = skew_join(tags, item_vectors, ITEM).groupBy("tag")
    per_tag = per_tag.agg(_mean_vector(), F.count("*").alias("n")).withColumn(
        "overall", prior
    )

    def shrink(tag_mean: Column, global_mean: Column) -> Column:
        return (F.col("n") * tag_mean + prior_weight * global_mean) / (
            F.col("n") + prior_weight
        )

    tag_vectors = per_tag.select(
        "tag", F.zip_with("features", "overall", shrink).alias("features")
    )
    new_item_tags = skew_join(tags, item_vectors.select(ITEM), ITEM, how="left_anti")
    per_item = skew_join(new_item_tags, tag_vectors, "tag").groupBy(ITEM)
    return per_item.agg(F.count("*").alias("n_tags"), _mean_vector())
