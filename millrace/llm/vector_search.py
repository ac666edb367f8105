"""Nearest neighbours by cosine, found through stable random projections and kd-trees.

Vectors are scaled to length one and projected to a few dimensions by Gaussian weights.  The squared ratio of a projected
distance to the true one then follows a chi-square distribution with as many degrees of freedom as dimensions.  A
query meets the vectors in order of projected distance and compares them exactly.  Once a vector nearer than the worst one
found would lie this far away in the projection with a probability of ``miss`` at most, the search stops.

The tops of the kd-tree, fitted to a bounded sample, deal all vectors to cells; every cell is a task's kd-tree of its own.
A query first searches its own cell, and then those cells that its stopping test, with what it has found, leaves open.
Equal vectors are indexed once, with the smallest of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def chi_square_limit(dimensions: int, miss: float) -> float:
    """The value that a chi-square variable of an even number of degrees of freedom exceeds with probability ``miss``."""
    def beyond(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1e3
    while high - low > 1e-9:
        low, high = (mid, high) if beyond(mid := (low + high) / 2) > miss else (low, mid)
    return high


class Boxes:
    """The boxes into which median cuts of the widest dimension divide points."""

    def __init__(self, points: np.ndarray, most: int):
        """Cut until no box has more than ``most`` points, unless all its points are equal."""
        self.cuts, self.members, corners = [], [], []
        dims = points.shape[1]
        waiting = [(np.arange(len(points)), np.full(dims, -np.inf), np.full(dims, np.inf), None)]
        while waiting:
            rows, low, high, parent = waiting.pop()
            if parent is not None:
                self.cuts[parent[0]][parent[1]] = len(self.cuts)
            own = points[rows]
            widths = np.ptp(own, axis=0) if len(rows) else np.zeros(dims)
            axis = int(np.argmax(widths))
            cut = float(np.median(own[:, axis])) if len(rows) > most else 0.0
            left = own[:, axis] < cut if len(rows) > most else np.zeros(len(rows), bool)
            if len(rows) <= most or not left.any():  # [axis, cut, left, right]; axis -1: box number
                self.cuts.append([-1, len(self.members), 0, 0])
                self.members.append(rows)
                corners.append((low, high))
                continue
            middle_high, middle_low = high.copy(), low.copy()
            middle_high[axis] = middle_low[axis] = cut
            node = len(self.cuts)
            self.cuts.append([axis, cut, 0, 0])
            waiting += [(rows[~left], middle_low, high, (node, 3)), (rows[left], low, middle_high, (node, 2))]
        self.low, self.high = (np.array([c[k] for c in corners]) for k in (0, 1))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        found, waiting = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            axis, cut, left, right = self.cuts[node]
            if axis < 0:
                found[rows] = cut
            elif len(rows):
                below = points[rows, axis] < cut
                waiting += [(left, rows[below]), (right, rows[~below])]
        return found

    def distances(self, point: np.ndarray) -> np.ndarray:
        """The squared distance from a point to each box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


class Projection:
    """Projects vectors, scaled to length one, to ``dimensions`` by Gaussian weights."""

    def __init__(self, length: int, dimensions: int, seed: int = 11):
        self.weights = np.random.default_rng(seed).standard_normal((length, dimensions))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
        scaled = vectors / largest
        return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True)) @ self.weights


class CellIndex:
    """The kd-tree of one cell's vectors."""

    def __init__(self, vectors: np.ndarray, first_ids: np.ndarray, project: Projection, limit: float):
        self.vectors, self.first_ids, self.project, self.limit = vectors, first_ids, project, limit
        self.lengths = np.sqrt((vectors ** 2).sum(axis=1))
        self.boxes = Boxes(project(vectors), 64)

    def nearest(self, query: np.ndarray, projected: np.ndarray, n: int, score: float) -> tuple[np.ndarray, np.ndarray]:
        """The places and cosines of the ``n`` nearest vectors found; those below ``score`` needn't be."""
        far, length = self.boxes.distances(projected), math.sqrt((query ** 2).sum())
        order = np.argsort(far, kind="stable")
        places, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 1
        # For vectors of length one the squared distance is 2 - 2 * cosine.
        while at < len(order) and far[order[at]] <= self.limit * max(2 - 2 * score, 1e-12):
            new = np.concatenate([self.boxes.members[b] for b in order[at:at + step]])
            if len(scores) == n:  # A quick product, equal but for rounding, leaves few vectors to score.
                quick = self.vectors.take(new, axis=0) @ query / (self.lengths[new] * length)
                new = new[~(quick < score - 1e-9)]
            places = np.r_[places, new]
            scores = np.r_[scores, (self.vectors[new] * query).sum(axis=1) / (self.lengths[new] * length)]
            best = np.lexsort((self.first_ids[places], -scores))[:n]
            places, scores = places[best], scores[best]
            score = max(score, scores[-1]) if len(scores) == n else score
            at, step = at + step, min(2 * step, 64)
        return places, scores


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """``vector, ids``: each distinct vector of ``rows`` (``id, vector``) with its ``most`` smallest ids, ascending.

    Rows are sorted by a hash first: Spark prepares arrays of floating-point numbers anew for every comparison.
    """
    by_vector = Window.partitionBy("hash", "vector").orderBy("id")
    whole = by_vector.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumn("hash", F.xxhash64("vector")).withColumn("k", F.row_number().over(by_vector)).where(F.col("k") <= most)
            .withColumn("ids", F.collect_list("id").over(whole)).where(F.col("k") == 1).select("vector", "ids"))


def nearest_vectors(vectors: DataFrame, is_query: Column, n: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    dimensions: int = 8, miss: float = 0.01, cell_rows: int = 16_384, most_cells: int = 4_096,
                    sample: int = 50_000) -> DataFrame:
    """``query_id, rank, id_col, score``: for each row of ``vectors`` where ``is_query`` holds, the ``n`` nearest other rows
    found, all if there are fewer.

    ``score`` is the cosine of the original vectors in double precision; rank 1 is the largest, and ties go to smaller
    ids.  Vectors that are null, zero or hold null or non-finite components take no part, nor do those whose length isn't the
    most common one, nor rows with a null id.  A repeated row is a neighbour of its copy.  Every vector is indexed; only the
    cuts between cells are fitted to a sample, of at most ``sample`` vectors.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("asked"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")).limit(0)
    rows, project = rows.where(F.size("vector") == lengths["length"]), Projection(lengths["length"], dimensions)
    limit = chi_square_limit(dimensions, miss)

    points = distinct_vectors(rows, n + 1).checkpoint()  # one of the n + 1 ids may be the query's own
    some = np.array([r[0] for r in points.select("vector").orderBy(F.xxhash64("vector")).limit(sample).collect()])
    n_cells = min(most_cells, max(1, math.ceil(points.count() / cell_rows)))
    cells = Boxes(project(some), math.ceil(len(some) / n_cells))

    @F.arrow_udf("int")
    def cell_of(own: pa.Array) -> pa.Array:
        return pa.array(cells.find(project(_matrix(own))), pa.int32())

    indexed = points.withColumn("cell", cell_of("vector")).checkpoint()
    # A cell that turned out larger than planned is dealt to several tasks.
    parts = {r["cell"]: math.ceil(r["count"] / (2 * cell_rows)) for r in indexed.groupBy("cell").count().collect()}
    n_parts = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
    index = indexed.select("cell", F.pmod(F.xxhash64("vector"), n_parts[F.col("cell")]).cast("int").alias("part"),
                           F.lit(False).alias("asked"), F.lit(0).cast("long").alias("query"), "vector", "ids", F.lit(-1.0).alias("score"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, cell = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "asked")], axis=1)
            for run in np.split(np.arange(len(keys)), np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1):
                if not len(run):
                    continue
                own, part = batch.slice(run[0], len(run)), tuple(keys[run[0]][:2])
                if part != key:
                    key, waiting, cell = part, [], None
                if not keys[run[0]][2]:
                    waiting.append(own)
                    continue
                if cell is None and waiting:
                    held = pa.Table.from_batches(waiting)
                    ids = held["ids"].combine_chunks()
                    cell = CellIndex(_matrix(held["vector"].combine_chunks()), ids.flatten().to_numpy()[np.r_[0, np.cumsum(ids.value_lengths())[:-1]].astype(int)], project, limit)
                if cell is None:
                    continue
                queries = _matrix(own["vector"])
                found = [cell.nearest(q, p, n + 1, s) for q, p, s in zip(queries, project(queries), own["score"].to_pylist(), strict=True)]
                same = [(cell.vectors[f[0]] == q).all(axis=1) for q, f in zip(queries, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own["query"].to_numpy(), [len(f[0]) for f in found])),
                     ids.take(pa.array(np.concatenate([f[0] for f in found]))), pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate(same))], ["query", "ids", "score", "same"])

    def search(queries: DataFrame) -> DataFrame:
        """``query, ids, score, same`` from ``query, vector, cell, score``, each query in the named cell; ``same`` marks the
        query's own vector."""
        part = F.explode(F.sequence(F.lit(0), n_parts[F.col("cell")] - 1)).alias("part")
        asked = queries.where(F.col("cell").isin(*parts)).select("cell", part, F.lit(True).alias("asked"), "query", "vector", F.lit(None).cast("array<long>").alias("ids"), "score")
        id_lists = index.withColumn("ids", F.col("ids").cast("array<long>"))
        return (id_lists.unionByName(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "asked")
                .mapInArrow(searched, "query long, ids array<long>, score double, same boolean"))

    queries = (rows.where("asked").select("vector").distinct().withColumn("query", F.monotonically_increasing_id())
               .withColumn("cell", cell_of("vector")).withColumn("score", F.lit(-1.0)).checkpoint())
    near = search(queries).checkpoint()
    ranked = Window.partitionBy("query").orderBy(F.desc("score"))
    worst = near.withColumn("k", F.row_number().over(ranked)).where(F.col("k") == n + 1).select("query", F.col("score").alias("worst"))

    @F.arrow_udf("array<int>")
    def open_cells(own: pa.Array, score: pa.Array, home: pa.Array) -> pa.Array:
        reach = limit * np.maximum(2 - 2 * score.to_numpy(), 1e-12)
        near = [np.flatnonzero(cells.distances(p) <= r) for p, r in zip(project(_matrix(own)), reach, strict=True)]
        return pa.array([c[c != h] for c, h in zip(near, home.to_numpy(), strict=True)], pa.list_(pa.int32()))

    others = (queries.drop("score").join(worst, "query", "left").withColumn("score", F.coalesce("worst", F.lit(-1.0)))
              .withColumn("cell", F.explode(open_cells("vector", "score", "cell"))).select("query", "vector", "cell", "score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    found = (near.unionByName(search(others)).withColumn("k", F.row_number().over(best)).where(F.col("k") <= n + 1)
             .groupBy("query").agg(F.collect_list(F.struct("score", "ids", "same")).alias("found")).join(queries.select("query", "vector"), "query"))
    # Every query of a vector shares its findings, less the query's own row.  Multiples of the vector can score higher.
    all_ids = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct((-f["score"]).alias("far"), i.alias("id"), (f["same"] & (i == F.col("query_id"))).alias("own")))))
    mine = F.array_position(F.transform("all", lambda x: x["own"]), True)
    return (rows.where("asked").select(F.col("id").alias("query_id"), "vector").join(found, "vector")
            .select("query_id", F.sort_array(all_ids).alias("all")).withColumn("mine", mine)
            .select("query_id", F.posexplode(F.slice(F.filter("all", lambda x, k: k != F.col("mine") - 1), 1, n)).alias("k", "x"))
            .select("query_id", (F.col("k") + 1).alias("rank"), F.col("x.id").alias(id_col), (-F.col("x.far")).alias("score")))
