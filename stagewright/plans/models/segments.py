"""Cluster merchants into segments by fee mix."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    sqrt,
    transform,
)

from stagewright.operators.skew import splittable_join
from stagewright.plans.accounts.ownership import get_account_attribute
from stagewright.plans.fees.loads import categorise_fees
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY
from stagewright.sources.scratch import materialise, materialise_with_counts

# A merchant's profile is the share of its fee lines in each of these fee families.
PROFILE_FAMILIES = (
    "Service_Charge",
    "Terminal_Rental",
    "Authorisation",
    "Compliance",
    "Gateway",
    "Chargebacks",
)

_MIN_TASKS = 8
_PROFILES_PER_TASK = 500_000


def merchant_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster merchants by fee mix with k-means to support pricing decisions.

    Merchants are weighted equally regardless of size. Writes the centroids to `segment_centres`,
    and each merchant's segment and distance from its centroid to `merchant_segments`.
    """
    run = Run(spark, data_dir, settings)
    merchants = materialise(_build_merchant_profiles(run))
    centroids = lit(_fit_centroids(merchants, segments, seed)).cast(
        "array<array<double>>"
    )
    share_columns = [
        col("centre")[i].alias(name.lower()) for i, name in enumerate(PROFILE_FAMILIES)
    ]
    centroids_df = spark.tvf.posexplode(centroids).toDF("segment", "centre")
    run.save("segment_centres", centroids_df.select("segment", *share_columns))

    min_distance = array_min("distances")
    segment = array_position("distances", min_distance).cast("int") - 1
    assignments = merchants.withColumn(
        "distances", transform(centroids, _euclidean_distance)
    ).select(
        "merchant_mid",
        "fee_rows",
        segment.alias("segment"),
        min_distance.alias("distance"),
    )
    return run.save("merchant_segments", assignments)


def _build_merchant_profiles(run: Run) -> DataFrame:
    fees = run.read("stage_fees").select("internal_mid", "fee_id")
    by_account = (
        categorise_fees(fees, run.read("fee_dimension"))
        .groupBy("internal_mid")
        .agg(
            count("*").alias("lines"),
            *[
                count_if(col("category_l2") == name).alias(name)
                for name in PROFILE_FAMILIES
            ],
        )
    )
    account_merchants = get_account_attribute(run.read("raw_accounts"), "merchant_mid")
    profile = array(*[F.sum(name) / F.sum("lines") for name in PROFILE_FAMILIES])
    return (
        splittable_join(by_account, account_merchants, ACCOUNT_KEY, "inner")
        .groupBy("merchant_mid")
        .agg(F.sum("lines").alias("fee_rows"), profile.alias("profile"))
    )


def _fit_centroids(merchants: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Return `segments` sorted centroids, or the distinct profiles if there are at most that many."""
    profiles, counts = materialise_with_counts(
        merchants.groupBy("profile").count(), rows=lit(True)
    )
    if counts["rows"] <= segments:
        return sorted(row.profile for row in profiles.collect())
    # Seeded initialisation is reproducible only with the same partitioning and row order, so
    # derive both from the profiles alone rather than from the session.
    num_partitions = max(_MIN_TASKS, math.ceil(counts["rows"] / _PROFILES_PER_TASK))
    points = (
        profiles.repartition(num_partitions, "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector(col("profile")).alias("features"), "count")
    )
    k_means = KMeans(k=segments, seed=seed, weightCol="count", tol=1e-3)
    centroids = k_means.fit(points).clusterCenters()
    if len(centroids) < segments:
        # The default initialisation can miss profiles that are very close together.
        centroids = k_means.setInitMode("random").fit(points).clusterCenters()
    return sorted(centroid.round(9).tolist() for centroid in centroids)


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = [
        F.pow(col("profile")[i] - centre[i], 2) for i in range(len(PROFILE_FAMILIES))
    ]
    return sqrt(sum(squared_diffs))
