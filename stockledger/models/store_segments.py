"""Cluster stores by the mix of product categories they order."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import null_to_zero
from stockledger.operators.ledger import demand_orders
from stockledger.operators.numbering import assign_ids
from stockledger.period import Period
from stockledger.session import run_concurrently
from stockledger.sources.parquet import write_table
from stockledger.sources.scratch import materialize

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
_SEEDS = range(4)
_STORES_PER_PARTITION = 20_000


def _build_store_profiles(
    category_counts: DataFrame, categories: DataFrame, min_orders: int
) -> DataFrame:
    """Build each store's ``profile``: the share of its orders in each category, ordered by category number."""
    category_numbers = F.sequence(F.lit(1), F.lit(categories.count()).cast("bigint"))
    return (
        category_counts.join(categories, "category")
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("n_orders"),
            F.map_from_entries(F.collect_list(F.struct("category_no", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("n_orders") >= min_orders)
        .withColumn(
            "profile",
            F.transform(
                category_numbers,
                lambda category_no: null_to_zero(F.col("counts")[category_no])
                / F.col("n_orders"),
            ),
        )
        .drop("counts")
    )


def _cluster_profiles(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Add a k-means ``segment``. MLlib samples per partition, so repartition and sort first for reproducibility."""
    n_stores = profiles.count()
    if n_stores == 0:
        return profiles.withColumn("segment", F.lit(0))
    features_df = (
        profiles.repartition(1 + n_stores // _STORES_PER_PARTITION, "store_id")
        .sortWithinPartitions("store_id")
        .withColumn("features", array_to_vector("profile"))
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments,
            seed=seed,
            initSteps=5,
            maxIter=100,
            tol=1e-6,
            predictionCol="segment",
        ).fit(features_df)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), round(
            model.summary.trainingCost / n_stores, 9
        )

    try:
        best_model = min(
            run_concurrently(
                features_df.sparkSession, [partial(fit, seed) for seed in _SEEDS]
            ),
            key=evaluate_model,
        )
        return materialize(best_model.transform(features_df).drop("features"))
    finally:
        features_df.unpersist()


def store_segments(
    sales_orders: DataFrame,
    products: DataFrame,
    period: Period,
    folder: str,
    n_segments: int = 4,
    min_orders: int = 20,
) -> DataFrame:
    """Return the segment and squared distance to its centroid for each store with at least ``min_orders`` orders.

    The centroids are written to ``segment_profiles``.
    """
    category_counts = materialize(
        demand_orders(sales_orders, period, "store_id")
        .join(products.select("sku_id", "category"), "sku_id")
        .dropna(subset=["store_id", "category"])
        .groupBy("store_id", "category")
        .count()
    )
    categories = assign_ids(
        category_counts.select("category").distinct(), ["category"], "category_no"
    )
    shares = (
        _cluster_profiles(
            materialize(_build_store_profiles(category_counts, categories, min_orders)),
            n_segments,
        )
        .select(
            "store_id",
            "n_orders",
            "segment",
            F.posexplode("profile").alias("place", "share"),
        )
        .withColumn("category_no", F.col("place") + 1)
    )
    centroids = shares.groupBy("segment", "category_no").agg(
        F.avg("share").alias("mean_share")
    )
    segment_profiles = write_table(
        centroids.join(categories, "category_no"), f"{folder}/segment_profiles"
    )
    return (
        shares.join(segment_profiles, ["segment", "category_no"])
        .groupBy("store_id", "n_orders", "segment")
        .agg(
            F.sum((F.col("share") - F.col("mean_share")) ** 2).alias("squared_distance")
        )
    )
