"""Data-driven binning with one-dimensional k-means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.sources.scratch import checkpoint


def fit_bands(
    df: DataFrame, value_col: str, centres: Sequence[float], steps: int = 20
) -> DataFrame:
    """Run k-means and add each row's final cluster (`band`) and its updated centroid (`centre`).

    Each iteration assigns rows to the nearest centroid, breaking ties by lowest index, then
    updates each centroid to its cluster mean. Runs on the counts per distinct value for up to
    `steps` iterations, stopping early on convergence.
    """
    if steps < 1 or not centres:
        raise ValueError("there must be at least one step and one centre")
    input_df = checkpoint(df)
    counts = checkpoint(input_df.groupBy(value_col).agg(F.count("*").alias("n")))
    mean = F.sum(F.col(value_col) * F.col("n")) / F.sum("n")

    centroids = [float(centre) for centre in centres]
    for _ in range(steps):
        prev_centroids = centroids
        band_means = dict(
            counts.groupBy(_nearest_centre_index(value_col, prev_centroids))
            .agg(mean)
            .collect()
        )
        centroids = [
            band_means.get(band, centre) for band, centre in enumerate(prev_centroids)
        ]
        if centroids == prev_centroids:
            break
    clustered_df = input_df.withColumn(
        "band", _nearest_centre_index(value_col, prev_centroids)
    )
    return clustered_df.withColumn("centre", F.get(F.lit(centroids), "band"))


def _nearest_centre_index(value_col: str, centres: list[float]) -> Column:
    # A single array literal is passed to the generated code instead of being compiled into it.
    centroid_array = F.lit(centres)
    distances = F.transform(
        centroid_array, lambda centre: F.abs(F.col(value_col) - centre)
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
