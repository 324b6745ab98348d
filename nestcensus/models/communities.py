"""Cluster sites into community types by their breeding species composition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nestcensus.functions import exprs
from nestcensus.operators.abundance import breeding_pairs
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.ranking import rank_rows
from nestcensus.sources.workspace import materialize

_SITES_PER_PARTITION = 50_000
_MIN_PARTITIONS = 8


def cluster_communities(
    broods: DataFrame, species_codes: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Run k-means on species proportions and return each site's ``community`` and centroid ``distance``."""
    pairs = breeding_pairs(broods.filter("popid IS NOT NULL"), ["popid", "species"])
    species_index = rank_rows(species_codes.select("species"), ["species"], "axis")
    sites = materialize(
        null_safe_join(pairs, species_index, ["species"], "inner")
        .groupBy("popid")
        .agg(
            *exprs(
                "sum(n) AS pairs",
                "map_from_entries(collect_list(struct(axis, n))) AS counts",
            )
        )
    )
    num_sites, num_features = sites.selectExpr(
        "count(*)", "max(array_max(map_keys(counts)))"
    ).first()
    if num_sites == 0:
        return sites.selectExpr("popid", "pairs", "0 AS community", "0D AS distance")

    # K-means is seeded per partition, so a reproducible fit needs partitioning based only on the data.
    repartitioned = sites.repartition(
        max(num_sites // _SITES_PER_PARTITION, _MIN_PARTITIONS), "popid"
    )
    shares_expr = (
        f"transform(sequence(1L, {num_features}L), a -> coalesce(counts[a], 0) / pairs)"
    )
    features_df = (
        repartitioned.sortWithinPartitions("popid")
        .selectExpr("popid", "pairs", f"{shares_expr} AS shares")
        .withColumn("features", array_to_vector("shares"))
    )
    if num_clusters > 1:
        # Lloyd's algorithm always converges, and only then is every site assigned to its nearest mean.
        k_means = KMeans(
            k=num_clusters,
            seed=1,
            maxIter=2**31 - 1,
            tol=1e-12,
            predictionCol="community",
        )
        assignments = k_means.fit(features_df).transform(features_df)
    else:
        assignments = features_df.selectExpr("*", "0 AS community")

    centroid_col = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("community").agg(centroid_col.alias("mean"))
    squared_diffs = (
        "zip_with(shares, mean, (share, usual) -> (share - usual) * (share - usual))"
    )
    distance_expr = f"sqrt(aggregate({squared_diffs}, 0D, (s, x) -> s + x)) AS distance"
    with_centroids = null_safe_join(assignments, centroids, ["community"])
    return with_centroids.selectExpr("popid", "pairs", "community", distance_expr)
