"""K-means clustering of L2-normalised item vectors, to group items liked by the same users."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import is_nonzero, squared_distance
from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise
from tastemill.vectors.arrays import matrix_to_list_array, to_matrix, unit_rows


def cluster_items(
    item_vectors: DataFrame,
    num_clusters: int = 20,
    max_iterations: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return each item's ``cluster`` and its unit vector's squared ``distance`` to the centroid.

    Items with a zero vector cannot be normalised and are dropped.
    """

    @F.arrow_udf("array<double>")
    def normalise(features: pa.Array) -> pa.Array:
        return matrix_to_list_array(unit_rows(to_matrix(features)))

    # k-means initialisation samples per partition, so the layout must not depend on input order.
    normalised = materialise(
        item_vectors.filter(is_nonzero(F.col("features")))
        .repartition("item_id")
        .sortWithinPartitions("item_id")
        .select("item_id", normalise("features").alias("direction"))
    ).withColumn("point", array_to_vector("direction"))

    if normalised.isEmpty():
        labelled = normalised.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=num_clusters,
            maxIter=max_iterations,
            seed=seed,
        )
        labelled = kmeans.fit(normalised).transform(normalised)
    centroid = vector_to_array(Summarizer.mean(F.col("point"))).alias("centre")
    with_centroids = skew_join(
        labelled, labelled.groupBy("cluster").agg(centroid), "cluster"
    )
    distance = squared_distance(F.col("direction"), F.col("centre"))
    return with_centroids.select("item_id", "cluster", distance.alias("distance"))
