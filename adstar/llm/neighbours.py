"""Nearest neighbours by cross-polytope hashing with many probes, reranked exactly.

A random rotation, made of sign changes and fast Hadamard transforms, turns a vector's direction,
and the axis that it lies nearest to is its hash. Two rotations give a bucket, and each table
has rotations of its own. Rows are stored in one bucket of each table. A query looks into every
bucket whose axes are nearly as close to it as the nearest ones. How near is measured: a sample
of the queries is compared with all rows, and the bound is set so that it finds :data:`RECALL` of
their true neighbours, whatever the vectors are like.

Neighbouring buckets travel together in cells of bounded size, where a query is compared with the
rows of the buckets that it probes. A bucket with more rows is dealt into several cells, so a
dense region is spread over tasks. Equal vectors are one row that remembers its smallest ids,
which are all that a list of nearest rows can hold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adstar.session import stage

TABLES = 3
#: Buckets of a table, at most.
BUCKETS = 2 ** 14
#: Queries compared with all rows to set the probing bound, and the share of their neighbours to find.
SAMPLE, RECALL = 128, 0.97
#: Rows of a cell at least and at most; between them, all tables make about ``CELLS`` cells.
CELL_ROWS, CELLS = (1_000, 200_000), 96
#: Distances held at a time.
BLOCK = 4_000_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths. The width is a power of two."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        step *= 2
    return rows / math.sqrt(width)


class Tables:
    """The rotations of all tables for vectors of ``size`` numbers."""

    def __init__(self, size: int):
        self.size, self.width = size, 1 << max(1, (size - 1).bit_length())
        self.second = min(self.width, max(1, BUCKETS // (4 * self.width)))
        self.buckets = 4 * self.width * self.second
        self.signs = np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, 2, 3, self.width))

    def gaps(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """For both rotations, how much farther each signed axis is than the nearest one, squared."""
        padded = np.zeros((len(vectors), self.width))
        padded[:, :self.size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        found = []
        for turn, kept in zip(self.signs[table], (self.width, self.second)):
            rows = padded
            for signs in turn:
                rows = hadamard(rows * signs)
            axes = np.concatenate([rows[:, :kept], -rows[:, :kept]], axis=1)
            found.append((axes.max(axis=1, keepdims=True) - axes) ** 2)
        return found

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table, numbered through all tables."""
        found = []
        for table in range(TABLES):
            first, second = (gaps.argmin(axis=1) for gaps in self.gaps(vectors, table))
            found.append(table * self.buckets + first * 2 * self.second + second)
        return np.stack(found, axis=1)

    def gaps_at(self, queries: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How far each query (row) is from the axes of each bucket in ``places`` (column)."""
        found, owners = np.zeros((len(queries), len(places))), places // self.buckets
        for table in np.unique(owners):
            first, second = self.gaps(queries, table)
            axes = np.divmod(places[owners == table] % self.buckets, 2 * self.second)
            found[:, owners == table] = first[:, axes[0]] + second[:, axes[1]]
        return found


def nearest(queries: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, distance`` of at least the ``count`` nearest rows of each query, ties included."""
    lengths, found = (rows ** 2).sum(axis=1), []
    step = max(1, BLOCK // len(rows))
    for start in range(0, len(queries), step):
        block = queries[start:start + step]
        own = (block ** 2).sum(axis=1)[:, None]
        squares = own + lengths - 2 * block @ rows.T
        last = np.partition(squares, min(count, len(rows)) - 1, axis=1)[:, min(count, len(rows)) - 1][:, None]
        query, row = np.nonzero(squares <= last + 1e-12 * (own + lengths.max()))  # these are measured exactly
        found.append((query + start, row, np.sqrt(((rows[row] - block[query]) ** 2).sum(axis=1))))
    return tuple(np.concatenate(part) for part in zip(*found))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't missing or zero, and all its numbers are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_points(rows: DataFrame, tables: Tables, count: int) -> DataFrame:
    """``id, ids, vector, places``: each different vector with its ``count`` smallest ids and its buckets."""
    order = Window.partitionBy("vector").orderBy("id")
    copies = (rows.withColumn("copy", F.dense_rank().over(order)).where(F.col("copy") <= count)
              .groupBy("vector").agg(F.min("id").alias("id"), F.collect_set("id").alias("ids")))

    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(places=list(tables.places(np.stack(batch["vector"]).astype(float))))

    return copies.select("id", "ids", "vector").mapInPandas(
        place, f"id long, ids array<long>, vector {copies.schema['vector'].dataType.simpleString()}, places array<long>")


def probing_bound(points: DataFrame, queries: DataFrame, tables: Tables, count: int) -> float:
    """The gap within which :data:`RECALL` of the true neighbours of a sample of the queries are found."""
    sample = queries.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toPandas()
    if not len(sample):
        return math.inf
    asked = np.stack(sample["vector"]).astype(float)

    def compare(batches):
        for batch in batches:
            if len(batch):
                query, row, distance = nearest(asked, np.stack(batch["vector"]).astype(float), count + 1)
                found = pd.DataFrame({"query": query, "distance": distance, "id": batch["id"].to_numpy()[row],
                                      "places": batch["places"].to_numpy()[row]})
                yield found[found["distance"] > 0]  # a query is a row itself

    order = Window.partitionBy("query").orderBy("distance", "id")
    found = (points.select("id", "vector", "places").mapInPandas(compare, "query long, distance double, id long, places array<long>")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).toPandas())
    if not len(found):
        return math.inf
    places, at = np.unique(np.stack(found["places"]), return_inverse=True)
    gaps = tables.gaps_at(asked, places)[found["query"].to_numpy()[:, None], at.reshape(len(found), TABLES)]
    return float(np.quantile(gaps.min(axis=1), RECALL, method="higher")) + 1e-9


class Cells:
    """Where each bucket is searched: small buckets share a cell, a large one is dealt into several.

    A cell belongs to one table, so it holds a row once.
    """

    def __init__(self, places: np.ndarray, counts: np.ndarray, buckets: int):
        order = np.argsort(places)
        self.places, counts = places[order], counts[order]
        most = int(np.clip(counts.sum() // CELLS, *CELL_ROWS))
        self.parts = -(-counts // most)
        self.first, cell, held = np.zeros(len(counts), np.int64), 0, 0
        for k, count in enumerate(counts):
            if held and (held + count > most or self.places[k] // buckets > self.places[k - 1] // buckets):
                cell, held = cell + 1, 0
            self.first[k] = cell
            cell, held = cell + self.parts[k] - 1, min(most, held + count)

    def of_rows(self, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.places, places)
        return self.first[at] + ids[:, None] % self.parts[at]

    def of_probes(self, probed: np.ndarray) -> np.ndarray:
        """The cells of the buckets that the flags ``probed`` mark."""
        parts = self.parts[probed]
        firsts = np.repeat(self.first[probed] - np.cumsum(parts) + parts, parts)
        return np.unique(firsts + np.arange(len(firsts)))


class Cell:
    """Rows of one cell, against which queries are compared."""

    def __init__(self):
        self.ids, self.places, self.vectors = [], [], []

    def add(self, rows: pd.DataFrame) -> None:
        self.ids.extend(rows["ids"])
        self.places.append(rows["place"].to_numpy(np.int64))
        self.vectors.append(np.stack(rows["vector"]))

    def compare(self, asked: pd.DataFrame, tables: Tables, most: float, count: int) -> pd.DataFrame:
        """``query, id, distance`` of the ``count`` nearest rows in the buckets that each query probes."""
        self.places, self.vectors = [np.concatenate(self.places)], [np.concatenate(self.vectors)]
        buckets, at = np.unique(self.places[0], return_inverse=True)
        queries, found = np.stack(asked["vector"]).astype(float), []
        probed = tables.gaps_at(queries, buckets) <= most
        for k, query in enumerate(asked["id"]):
            rows = np.flatnonzero(probed[k][at])
            if len(rows):
                _, row, distance = nearest(queries[k:k + 1], self.vectors[0][rows].astype(float), count)
                ranked = sorted((d, i) for d, r in zip(distance.tolist(), rows[row]) for i in self.ids[r])
                found.extend((query, i, d) for d, i in ranked[:count])
        return pd.DataFrame(found, columns=["query", "id", "distance"]).astype({"query": "int64", "id": "int64", "distance": float})


def search(points: DataFrame, queries: DataFrame, tables: Tables, cells: Cells, most: float, count: int) -> DataFrame:
    """``query, id, distance``: for each query and cell that it probes, the ``count`` nearest ids."""
    columns = ["cell", "asks", "place", "id", "ids", "vector"]
    schema = f"cell long, asks boolean, place long, id long, ids array<long>, vector {points.schema['vector'].dataType.simpleString()}"

    def store(batches):
        for batch in batches:
            if len(batch):
                placed = cells.of_rows(np.stack(batch["places"]), batch["id"].to_numpy())
                for table in range(TABLES):
                    yield batch.assign(cell=placed[:, table], asks=False, place=batch["places"].str[table])[columns]

    def ask(batches):
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.iloc[k:k + 64]
                probed = tables.gaps_at(np.stack(part["vector"]).astype(float), cells.places) <= most
                found = [cells.of_probes(flags) for flags in probed]
                rows = part.iloc[np.repeat(np.arange(len(part)), [len(f) for f in found])]
                yield rows.assign(cell=np.concatenate(found), asks=True, place=0, ids=None)[columns]

    def compare(batches):
        number, cell = None, None
        for batch in batches:
            for own, rows in batch.groupby("cell"):
                if own != number:
                    number, cell = own, Cell()
                stored, asked = rows[~rows["asks"]], rows[rows["asks"]]
                if len(stored):
                    cell.add(stored)
                if len(asked) and cell.ids:
                    yield cell.compare(asked, tables, most, count)

    both = (points.select("id", "ids", "vector", "places").mapInPandas(store, schema)
            .unionByName(queries.select("id", "vector").mapInPandas(ask, schema)))
    return (both.repartition("cell").sortWithinPartitions("cell", "asks")
            .mapInPandas(compare, "query long, id long, distance double"))


def nearest_neighbours(vectors: DataFrame, asks: Column, count: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest other rows of each row where ``asks`` holds.

    ``score`` is the Euclidean distance of the stored vectors in double precision, and equal
    distances are ordered by ``vec_id``. A query gets fewer rows only if there are no more.

    Vectors that are missing or zero, or hold a missing or non-finite number, take no part, nor do
    rows without an id or vectors of another length than most. Repeated rows count once. An empty
    table gives no rows.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                           F.coalesce(asks, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector"))))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    tables = Tables(size["size"] if size else 1)
    rows = rows.where(F.size("vector") == tables.size)
    points = stage(distinct_points(rows.select("id", "vector"), tables, count + 1), "points")

    counts = points.select(F.explode("places").alias("place")).groupBy("place").count().toPandas()  # at most all buckets
    cells = Cells(counts["place"].to_numpy(np.int64), counts["count"].to_numpy(np.int64), tables.buckets)
    asked = rows.where("asks").select("id", "vector")
    queries = stage(asked.groupBy("vector").agg(F.min("id").alias("id"), F.collect_set("id").alias("asked")), "queries")
    found = search(points, queries, tables, cells, probing_bound(points, queries, tables, count), count + 1)

    best = found.groupBy("query").agg(F.sort_array(F.collect_set(F.struct("distance", "id"))).alias("found"))
    each = queries.select(F.col("id").alias("query"), F.explode("asked").alias("query_id")).join(best, "query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, count)
    return (each.select("query_id", F.posexplode(others).alias("rank", "row"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("row.id").alias("vec_id"), F.col("row.distance").alias("score")))
