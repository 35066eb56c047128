"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised by its own set of centroids, so a few
centroids make many cells: one for each pair (Babenko and Lempitsky, "The
Inverted Multi-Index", 2012).  A query walks the pairs in order of summed
distance with a heap until the cells it has met hold enough vectors, and those
are ranked by their exact distance.

Centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed.
Equal vectors are one entry that keeps its smallest ids, as many as a query
can need.  The cells of one left centroid lie together on a shelf; shelves and
their queries are compared in blocks, so neither has to fit one task.

Defined cases: null and zero vectors and those with null or non-finite
components take no part, nor do vectors of another length than most; ties go
to the smaller id; with few vectors each query gets all others; an empty table
gives an empty result; rows with equal ids are separate vectors, except that a query never finds its own id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import saved, table

NEIGHBOURS = 10
CENTROIDS = 64
SAMPLE = 20_000
ROUNDS = 12
# A query looks at this part of all vectors, and at no fewer than the number beside it.
# Vectors without any structure, the hardest case, need 0.3 for a recall of 0.9; real ones need far less.
EXAMINED, LEAST_EXAMINED = 0.45, 2000
BLOCK = 2048


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and of ``b``, by einsum, which starts no threads of its own."""
    return (a ** 2).sum(axis=1)[:, None] - 2 * np.einsum("id,jd->ij", a, b) + (b ** 2).sum(axis=1)


def centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centres of ``points`` by k-means."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(5).permutation(len(distinct))[:count]].astype(float)
    for _ in range(ROUNDS):
        nearest = squared_distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells (left centroid times the number of right ones, plus right centroid) in order of summed distance.

    ``left`` and ``right`` are a query's distances to the centroids of each half.
    """
    by_left, by_right = np.argsort(left), np.argsort(right)
    heap, cells, found = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i] * len(right) + by_right[j])
        if sizes[cell]:
            cells.append(cell)
            found += sizes[cell]
        # Each pair is reached once: along its row, or down the first column.
        if j + 1 < len(right):
            heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
    return cells


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: Column, neighbours: int = NEIGHBOURS, examined: float = EXAMINED) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors`` (``vec_id, embedding``) where ``queries`` holds.

    ``score`` is the Euclidean distance in double precision.
    """
    known = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("is_query"))
    length = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    known = known.where(F.size("embedding") == length["n"])
    half = length["n"] // 2
    sample = np.array([r[0] for r in known.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()])
    halves = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)
    cells = len(halves[0]) * len(halves[1])

    def to_centroids(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return squared_distances(points[:, :half], halves[0]), squared_distances(points[:, half:], halves[1])

    @F.pandas_udf("shelf int, cell int")
    def cell_of(embedding: pd.Series) -> pd.DataFrame:
        left, right = to_centroids(np.stack(embedding))
        shelf = left.argmin(axis=1)
        return pd.DataFrame({"shelf": shelf, "cell": shelf * len(halves[1]) + right.argmin(axis=1)})

    # One more than asked for, as the query itself may be among them.
    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = saved(known.drop("is_query").withColumn("_copy", copies).where(F.col("_copy") <= neighbours + 1)
                    .withColumn("_at", cell_of("embedding")).select("vec_id", "embedding", "_at.*"))
    sizes = np.zeros(cells, np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    enough = max(LEAST_EXAMINED, int(examined * sizes.sum()))

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, point in zip(batch["vec_id"], batch["embedding"]):
                left, right = to_centroids(point[None, :])
                wanted = np.sort(nearest_cells(left[0], right[0], sizes, enough))
                by_shelf = np.split(wanted, np.flatnonzero(np.diff(wanted // len(halves[1]))) + 1)
                yield pd.DataFrame({"query_id": query_id, "shelf": [c[0] // len(halves[1]) for c in by_shelf],
                                    "wanted": by_shelf, "embedding": [point] * len(by_shelf)})

    asked = saved(known.where("is_query").select("vec_id", "embedding").mapInPandas(
        probes, "query_id long, shelf int, wanted array<int>, embedding array<double>"))
    blocks = lambda rows, name: rows.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = saved(blocks(entries, "entry_blocks").join(blocks(asked, "query_blocks"), "shelf"))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own kind, for every block of the other kind."""
        return (rows.join(counts, "shelf").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("entry_blocks", "query_blocks"))

    def ranked(entry: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(entry):
            entry = entry.sort_values("vec_id")
            ids, cell, points = entry["vec_id"].to_numpy(), entry["cell"].to_numpy(), np.stack(entry["embedding"])
            for query_id, wanted, point in zip(query["query_id"], query["wanted"], query["embedding"]):
                at = np.flatnonzero(np.isin(cell, wanted) & (ids != query_id))
                score = np.sqrt(((points[at] - point) ** 2).sum(axis=1))
                best = np.argsort(score, kind="stable")[:neighbours]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
        return pd.concat(found)

    keys = ["shelf", "entry_block", "query_block"]
    near = (dealt(entries, "vec_id", "entry_block", "query_block").groupBy(*keys)
            .cogroup(dealt(asked, "query_id", "query_block", "entry_block").groupBy(*keys))
            .applyInPandas(ranked, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
