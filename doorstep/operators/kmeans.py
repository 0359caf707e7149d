"""K-means with deterministic initialisation, run on distinct points weighted by frequency.

MLlib's random initialisation depends on the partitioning and can waste a cluster on a single extreme outlier, such
as a standing order. Quantile-based initialisation gives balanced, reproducible clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when

from doorstep.storage.scratch import ScratchDir

Point = tuple[float, ...]

MAX_ITERATIONS = 200
# Training has converged when at most this fraction of rows is closer to another cluster's mean than to its own.
MAX_REASSIGNED_FRACTION = 0.02


def _squared_distances_sql(columns: Sequence[str], centroids: Sequence[Point]) -> str:
    """Build a SQL expression for the array of squared distances to the centroids."""
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(columns, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"


def nearest_centroid(columns: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to the point in ``columns``."""
    distances = _squared_distances_sql(columns, centroids)
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _compute_centroids(
    points: DataFrame, columns: Sequence[str], cluster: Column, prev_cluster: Column
) -> tuple[list[Point], float]:
    """Return the centroid of each non-empty cluster and the fraction of rows that were reassigned."""
    num_reassigned = F.sum(when(cluster != prev_cluster, col("count")).otherwise(0))
    weighted_sums = expr(
        f"array({', '.join(f'sum(count * `{name}`)' for name in columns)})"
    )
    cluster_stats = sorted(
        points.groupBy(cluster)
        .agg(F.sum("count"), num_reassigned, weighted_sums)
        .collect()
    )
    centroids = [
        tuple(total / size for total in sums) for _, size, _, sums in cluster_stats
    ]
    return centroids, sum(row[2] for row in cluster_stats) / sum(
        row[1] for row in cluster_stats
    )


def _assign_initial_clusters(df: DataFrame, columns: Sequence[str], k: int) -> Column:
    """Assign rows to ``k`` quantile buckets by the sum of their coordinates."""
    coord_sum = sum(col(name) for name in columns)
    upper_bounds = df.agg(
        percentile_approx(coord_sum, [(i + 1) / k for i in range(k)])
    ).first()[0]
    return sum((coord_sum > bound).cast("int") for bound in upper_bounds)


def fit_centroids(df: DataFrame, columns: Sequence[str], k: int) -> list[Point]:
    """Fit ``k`` centroids, sorted by coordinate sum. Return fewer only if there are too few distinct points."""
    with ScratchDir(df.sparkSession) as scratch:
        points = scratch.store(df.groupBy(*columns).count())
        first_points = points.select(*columns).take(k + 1)
        if len(first_points) <= k:
            return sorted(map(tuple, first_points), key=sum)
        prev_centroids, prev_cluster = [], lit(-1)
        centroids, _ = _compute_centroids(
            points, columns, _assign_initial_clusters(df, columns, k), prev_cluster
        )
        for _ in range(MAX_ITERATIONS):
            while len(centroids) < k:
                farthest_first = points.orderBy(
                    expr(f"-array_min({_squared_distances_sql(columns, centroids)})"),
                    *columns,
                )
                centroids.append(tuple(farthest_first.select(*columns).first()))
                prev_cluster = lit(-1)
            cluster = nearest_centroid(columns, centroids)
            new_centroids, reassigned_fraction = _compute_centroids(
                points, columns, cluster, prev_cluster
            )
            if reassigned_fraction <= MAX_REASSIGNED_FRACTION:
                return sorted(prev_centroids, key=sum)
            prev_centroids, prev_cluster, centroids = centroids, cluster, new_centroids
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} steps")
