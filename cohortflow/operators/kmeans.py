"""Lloyd's k-means as DataFrame passes, with fixed starting centers.

The points stay distributed. Each round assigns every point to its nearest
center with one SQL expression (the k centers are literals: k x d numbers)
and computes, per cluster, the point count and exact scaled sums in one
global aggregate, so only one row of k x (2d + 1) numbers reaches the Spark
driver. Values beyond a billion count as a billion. Means from exact sums are the same at any partitioning, which makes
"no assignment changed" the same test as "the centers did not move".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.columns import LARGE


def _literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def distance_sql(features: Sequence[str], center: Sequence[float]) -> str:
    """Squared Euclidean distance to ``center``, summed in feature order."""
    return " + ".join(f"((`{f}` - {_literal(c)}) * (`{f}` - {_literal(c)}))"
                      for f, c in zip(features, center))


def nearest_center_sql(k: int) -> str:
    """Index of the smallest of the columns _d0.._d{k-1}; ties go to the lower index."""
    whens = []
    for j in range(k - 1):
        cond = " AND ".join(f"_d{j} <= _d{o}" for o in range(j + 1, k))
        whens.append(f"WHEN {cond} THEN {j}")
    return f"CASE {' '.join(whens)} ELSE {k - 1} END" if whens else "0"


def assign(points: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]],
           keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``cluster``: the nearest center of each point."""
    with_d = points.selectExpr(*[f"`{c}`" for c in dict.fromkeys([*keep, *features])],
                               *[f"{distance_sql(features, c)} AS _d{j}" for j, c in enumerate(centers)])
    return with_d.selectExpr(*[f"`{c}`" for c in dict.fromkeys([*keep, *features])],
                             f"CAST({nearest_center_sql(len(centers))} AS INT) AS cluster")


def starting_centers(points: DataFrame, key: str, features: Sequence[str], k: int) -> list[list[float]]:
    """The points of the k smallest keys whose vectors are pairwise different; all of them, if fewer."""
    firsts = (points.groupBy(*features).agg(F.min(key).alias("_first"))
              .orderBy("_first").limit(k).collect())
    return [[float(r[f]) for f in features] for r in firsts]


def _as_whole_numbers(features: Sequence[str]) -> list[Column]:
    """Each feature as two whole numbers, its first six decimals and the rest, whose sums are exact."""
    columns = []
    for i, f in enumerate(features):
        x = F.greatest(F.least(F.col(f), F.lit(LARGE)), F.lit(-LARGE))
        whole = F.rint(x * 1e6)
        columns += [whole.cast("long").alias(f"_w{i}"), F.rint((x - whole / 1e6) * 1e15).cast("long").alias(f"_r{i}")]
    return columns


def _move(points: DataFrame, features: Sequence[str], centers: list[list[float]]) -> list[list[float]]:
    """One round: per-cluster counts and exact sums in one global aggregate (no shuffle)."""
    sums = [f"{part}{i}" for i in range(len(features)) for part in ("_w", "_r")]
    assigned = assign(points, features, centers, keep=sums)
    aggs = []
    for j in range(len(centers)):
        aggs.append(f"COUNT_IF(cluster = {j}) AS n{j}")
        aggs += [f"SUM(IF(cluster = {j}, {s}, NULL)) AS s{j}{s}" for s in sums]
    row = assigned.selectExpr(*aggs).first()
    moved = [list(c) for c in centers]
    for j in range(len(centers)):
        if row[f"n{j}"]:
            moved[j] = [(row[f"s{j}_w{i}"] / 1e6 + row[f"s{j}_r{i}"] / 1e15) / row[f"n{j}"] for i in range(len(features))]
    return moved


def kmeans(points: DataFrame, key: str, features: Sequence[str], k: int,
           max_rounds: int = 50) -> tuple[DataFrame, list[list[float]]]:
    """Assigns each point a cluster 0..k-1; returns (key, cluster) rows and the centers used.

    Round r assigns with the centers from round r-1 and moves them; it stops
    once an assignment repeats the previous one (the centers stopped moving)
    or after ``max_rounds`` assignments. Fewer than ``k`` distinct points are as many clusters.
    """
    points = points.select(key, *features, *_as_whole_numbers(features)).checkpoint(eager=True)
    history = [starting_centers(points, key, features, k)]
    if not history[0]:
        return points.select(key, F.lit(0).alias("cluster")), []
    for rnd in range(1, max_rounds):
        if rnd >= 2 and history[-1] == history[-2]:
            break
        history.append(_move(points, features, history[-1]))
    centers = history[-1]
    return assign(points, features, centers, keep=[key]).select(key, "cluster"), centers
