"""Customer segmentation using k-means on log-transformed orders, spend and units."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import revenue
from tillbook.sources.scratch import materialize

_FEATURE_COLUMNS = ("transaction_count", "spend", "units")
_BINS_PER_LOG_UNIT = 16
# Fixed, because the random initialization of k-means depends on how its input is partitioned.
_TRAINING_PARTITIONS = 4


def customer_totals(silver_df: DataFrame) -> DataFrame:
    """Aggregate transaction count, spend and units per customer. Null or negative sums become 0."""
    return (
        silver_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.greatest(revenue(), F.lit(0)).alias("spend"),
            F.greatest(F.sum("quantity"), F.lit(0)).alias("units"),
        )
    )


def segment_customers(
    silver_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `customer_totals` with a `segment`, numbered from the smallest buyers to the largest.

    Centroids are fitted to a fine grid of cells weighted by customer count, so the cost per
    iteration is independent of the number of customers. Each customer is then assigned to the
    nearest centroid.
    """
    customers_df = materialize(customer_totals(silver_df))
    features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    centroids = sorted(
        _fit_centroids(customers_df, features, num_segments, seed), key=sum
    )
    if not centroids:
        return customers_df.withColumn("segment", F.lit(0))

    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers_df.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    customers_df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit at most `k` centroids. With `k` or fewer grid cells, each cell becomes a centroid."""
    cell = F.array(
        *(
            F.rint(feature * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
            for feature in features
        )
    )
    cells_df = customers_df.groupBy(cell.alias("cell")).count()
    if len(first_rows := cells_df.take(k + 1)) <= k:
        return [row.cell for row in first_rows]

    training_df = (
        cells_df.repartition(_TRAINING_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
    )
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=60, tol=2e-3).fit(
        training_df
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]
