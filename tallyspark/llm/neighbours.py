"""Nearest neighbours by largest inner product, through an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of
its own centroids, so that a few centroids make many cells.  For a query, a heap
yields pairs of centroids by the sum of their distances (negative inner
products), until the cells visited hold a set share of all vectors.  The vectors
in those cells are ranked by their exact inner products.

Cells are dealt into blocks of bounded size, a large cell over several, and
queries into chunks; each task ranks one chunk in one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

NEIGHBOURS = 20
#: Centroids for each half; cells are their pairs.
CENTROIDS = 32
#: Vectors, at most, from which the centroids are learned.
TRAINING_ROWS = 20_000
#: Share of the vectors that a query's cells hold.  Evenly spread vectors need a large one.
VISITED = 0.6
BLOCK_ROWS = 8192
CHUNK_ROWS = 2048


def learn_centroids(halves: np.ndarray, count: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows by k-means with a fixed start."""
    chosen = np.random.default_rng(0).permutation(len(halves))[:count]
    centroids = halves[chosen]
    for _ in range(rounds):
        nearest = assign(halves, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, halves)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def assign(halves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * halves @ centroids.T, axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by rising sum of the halves' distances until they hold ``wanted`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    heap, cells, held = [(x[0] + y[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append(int(a[i]) * len(second) + int(b[j]))
        held += sizes[cells[-1]]
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return cells


def rank_block(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's best rows of one block, among its own cells; ties go to the smaller id."""
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, cells = rows["vec_id"].to_numpy()[order], rows["cell"].to_numpy()[order]
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)[order]
    found = []
    for start in range(0, len(queries), 128):
        part = queries.iloc[start:start + 128]
        targets = np.stack(part["vector"].to_numpy()).astype(float)
        scores = targets @ vectors.T
        for query, target, visited, near in zip(part["vec_id"], targets, part["cells"], scores):
            open_cells = np.unpackbits(np.frombuffer(visited, np.uint8))
            own = np.flatnonzero(open_cells[cells] & (ids != query))
            if len(own) > count:  # rounding may differ by place: keep all that could tie, then score them alike
                own = own[near[own] >= np.partition(near[own], -count)[-count] - 1e-9]
            exact = (vectors[own] * target).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:count]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[own[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, visited: float = VISITED) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``.  Rows with the query's own id are no
    candidates.  Vectors take no part if they are null, zero, hold a null or
    non-finite component, have no id, or differ in length from most others;
    repeated queries count once.  Cells are visited until they hold the ``visited``
    share of all vectors and enough for ``count`` neighbours.
    """
    spark = vectors.sparkSession
    whole = """vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)
               and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    schema = "vec_id long, vector array<double>"
    vectors = vectors.where(whole).selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as vector")
    queries = queries.where(whole).selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as vector").distinct()
    total = vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < TRAINING_ROWS).limit(2 * TRAINING_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample["vector"].map(len).mode()[0])
    known = np.stack([v for v in sample["vector"] if len(v) == size])
    middle = size // 2
    first, second = learn_centroids(known[:, :middle]), learn_centroids(known[:, middle:])
    cells = len(first) * len(second)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                data = np.stack(part["vector"].to_numpy())
                yield part.assign(cell=assign(data[:, :middle], first) * len(second) + assign(data[:, middle:], second))

    same_size = F.size("vector") == size
    placed = stored(vectors.where(same_size).mapInPandas(place, f"{schema}, cell int"), "multi-index")
    sizes = np.zeros(cells, np.int64)
    for row in placed.groupBy("cell").count().collect():  # one row for each of the cells
        sizes[row["cell"]] = row["count"]

    # Small cells share a block, large ones are cut into several.
    starts, parts, block, filled = np.zeros(cells, int), np.ones(cells, int), 0, 0
    for cell in range(cells):
        parts[cell] = max(1, -(-sizes[cell] // BLOCK_ROWS))
        if filled and filled + sizes[cell] > BLOCK_ROWS:
            block, filled = block + 1, 0
        starts[cell] = block
        block, filled = (block + parts[cell], 0) if parts[cell] > 1 else (block, filled + sizes[cell])
    chunks = max(1, -(-queries.count() // CHUNK_ROWS))

    def route(parts_of: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts_of:
            rows = []
            for query, vector in zip(part["vec_id"], part["vector"]):
                own = nearest_cells(-first @ vector[:middle], -second @ vector[middle:], sizes, max(visited * total, count + 1))
                mask = np.zeros(-(-cells // 8) * 8, np.uint8)
                mask[own] = 1
                held = [c for c in own if sizes[c]]
                blocks = {int(starts[c] + i) for c in held for i in range(parts[c])}
                packed = np.packbits(mask).tobytes()
                rows += [(query, vector, packed, b) for b in sorted(blocks)]
            yield pd.DataFrame(rows, columns=["vec_id", "vector", "cells", "block"])

    lookup = F.array(*[F.struct(F.lit(int(s)).alias("start"), F.lit(int(p)).alias("parts")) for s, p in zip(starts, parts)])
    at = F.get(lookup, F.col("cell"))
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    routed = queries.where(same_size).mapInPandas(route, f"{schema}, cells binary, block int").withColumn("chunk", chunk)
    dealt = (placed.withColumn("block", (at["start"] + F.pmod(F.hash("vec_id"), at["parts"])).cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    found = routed.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInPandas(
        lambda q, rows: rank_block(q, rows, count) if len(q) and len(rows) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours, among all embeddings, of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
