"""K-means clustering on normalised profiles: each category's share of a key's total, regardless of its size."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
)

from spokeslice.functions.columns import ColumnOrName
from spokeslice.functions.vectors import sparse_vector
from spokeslice.operators.running import with_row_index
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import cached, materialise


def _fit_best_model(points: DataFrame, k: int, restarts: int, seed: int) -> KMeansModel:
    """Run concurrent k-means restarts to convergence; prefer the most non-empty clusters, then the lowest cost."""

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed + restart,
            initSteps=k,
            maxIter=300,
            tol=1e-9,
            weightCol="copies",
        ).fit(points)

    def sort_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(size > 0 for size in model.summary.clusterSizes), round(
            model.summary.trainingCost, 9
        )

    return min(
        run_concurrently(
            points.sparkSession, *[partial(fit, restart) for restart in range(restarts)]
        ),
        key=sort_key,
    )


def _summarise_clusters(
    assigned: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members with their centroid distances, the clusters, and the centroids (mean share per category)."""
    entries = assigned.select(key, "total", "prediction", inline("shares"))
    clusters = assigned.groupBy("prediction").agg(
        F.min(key).alias("cluster_id"), count("*").alias("size")
    )
    sums = (
        entries.groupBy("prediction", "index")
        .agg(F.sum("share").alias("sum"))
        .join(clusters, "prediction")
    )
    centroids = materialise(
        sums.select("prediction", "index", (col("sum") / col("size")).alias("mean")),
        "means",
    )
    # Each category a member lacks adds its squared mean. Decimals keep the subtraction ("all" - "own") exact.
    squared_mean_sum = F.sum(F.pow("mean", 2).cast("decimal(31,30)"))
    distance = sqrt(col("squares") + (col("all") - col("own")).cast("double"))
    members = (
        entries.join(centroids, ["prediction", "index"])
        .groupBy(key, "total", "prediction")
        .agg(
            F.sum(F.pow(col("share") - col("mean"), 2)).alias("squares"),
            squared_mean_sum.alias("own"),
        )
        .join(
            centroids.groupBy("prediction")
            .agg(squared_mean_sum.alias("all"))
            .join(clusters, "prediction"),
            "prediction",
        )
        .select(key, "total", "cluster_id", distance.alias("distance"))
    )
    return members, clusters, centroids


def cluster_by_shares(
    df: DataFrame,
    key: str,
    category: str,
    amount: ColumnOrName,
    k: int,
    min_total: int = 1,
    restarts: int = 4,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the keys whose total ``amount`` is at least ``min_total`` by the share of each ``category`` in it.

    Returns the members, with ``total``, ``cluster_id`` and the Euclidean ``distance`` to their centroid, and the
    clusters, with ``size`` and ``mean_profile``. A cluster's id is its lowest key. There are fewer than ``k`` clusters
    only if there are fewer distinct profiles. Profiles are sparse, so there may be any number of categories.
    """
    amounts = materialise(
        df.groupBy(key, category).agg(F.sum(amount).alias("amount")), "amounts"
    )
    categories = with_row_index(
        amounts.select(category).distinct(), [category], "index"
    )
    shares = transform(
        "amounts", lambda entry: entry.withField("share", entry["share"] / col("total"))
    )
    category_amounts = sort_array(
        collect_list(struct("index", col("amount").alias("share")))
    )
    profiles = materialise(
        amounts.join(categories, category)
        .groupBy(key)
        .agg(F.sum("amount").alias("total"), category_amounts.alias("amounts"))
        .filter(col("total") >= min_total)
        .select(key, "total", shares.alias("shares")),
        "profiles",
    )
    features = sparse_vector(
        categories.count(), col("shares.index"), col("shares.share")
    )

    distinct_profiles = (
        profiles.groupBy("shares")
        .agg(count("*").alias("copies"))
        .withColumn("features", features)
    )
    with cached(materialise(distinct_profiles, "distinct-profiles")) as points:
        k = min(k, points.count())
        assigned = (
            _fit_best_model(points, k, restarts, seed).transform(
                profiles.withColumn("features", features)
            )
            if k > 1
            else profiles.withColumn("prediction", lit(0))
        )
    members, clusters, centroids = _summarise_clusters(
        materialise(assigned.drop("features"), "assigned"), key
    )
    profile = map_from_entries(
        sort_array(collect_list(struct(category, "mean")))
    ).alias("mean_profile")
    return members, centroids.join(categories, "index").join(
        clusters, "prediction"
    ).groupBy("cluster_id", "size").agg(profile)
