"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash table cuts space into cells by a few random projections (Gaussian, so 2-stable)
and holds the vectors of each cell. A query visits its own cell, then the cells around it
in the order in which they are most likely to hold near vectors: by how far the query lies
from the borders to be crossed. What all tables offer is ranked by exact cosine.

Vectors are dealt at random into shards with tables of their own, and queries into blocks;
each pair of the two is a task that returns its few best. So a crowded cell is spread over
all shards, and no task's size depends on how the vectors cluster.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import read_columns

# Tables, projections in each, width of a cell for unit vectors, and cells visited in each table.
TABLES, PROJECTIONS, WIDTH, PROBES = 6, 8, 2.0, 350
SHARD_VECTORS, BLOCK_QUERIES = 100_000, 50_000
# Small sets get smaller shards, so that all cores have work.
LEAST_SHARD = 4_000
CHUNK = 256


class Tables:
    """Hash tables over unit vectors."""

    def __init__(self, unit: np.ndarray, tables: int = TABLES, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(tables, unit.shape[1], PROJECTIONS))
        self.shifts = rng.uniform(0, WIDTH, (tables, PROJECTIONS))
        self.moves = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))
        self.places = 97 ** np.arange(PROJECTIONS)  # cells of unit vectors are far fewer in a direction
        self.cells = []
        for t in range(tables):
            at, _ = self._locate(unit, t)
            self.cells.append(np.unique(at @ self.places, return_inverse=True))

    def _locate(self, unit: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        at = (unit @ self.lines[table] + self.shifts[table]) / WIDTH
        cell = np.floor(at)
        return cell.astype(np.int64), at - cell

    def candidates(self, queries: np.ndarray, probes: int = PROBES) -> np.ndarray:
        """Which vectors lie in a cell that a query visits, queries by vectors."""
        found = np.zeros((len(queries), len(self.cells[0][1])), bool)
        for t, (codes, member) in enumerate(self.cells):
            cell, inside = self._locate(queries, t)
            # Squared way to the border that each move crosses, summed over projections.
            way = inside**2 @ (self.moves < 0).T + (1 - inside) ** 2 @ (self.moves > 0).T
            nearest = np.argpartition(way, min(probes, way.shape[1]) - 1, axis=1)[:, :probes]
            visited = (cell @ self.places)[:, None] + (self.moves @ self.places)[nearest]
            at = np.minimum(np.searchsorted(codes, visited), len(codes) - 1)
            hit = np.zeros((len(queries), len(codes) + 1), bool)
            np.put_along_axis(hit, np.where(codes[at] == visited, at, len(codes)), True, axis=1)
            found |= hit[:, member]
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query, repeated ids merged.

    A query whose cells hold fewer than ``k`` is compared with all vectors.
    """
    vectors = vectors.sort_by("id")
    asked, ids = (np.asarray(t["id"].to_pylist(), np.int64) for t in (queries, vectors))
    out: list[tuple[np.ndarray, ...]] = []
    if len(asked) and len(ids):
        q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
        q_unit, v_unit = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (q, v))
        tables = Tables(v_unit)
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        last = min(k, len(first)) - 1

        def merged(x: np.ndarray) -> np.ndarray:
            """The largest value of each distinct id."""
            return x if len(first) == len(ids) else np.maximum.reduceat(x, first, axis=1)

        for a in range(0, len(asked), CHUNK):
            part = slice(a, a + CHUNK)
            others = asked[part, None] != ids[None]
            allowed = tables.candidates(q_unit[part]) & others
            few = merged(allowed).sum(1) < k
            allowed[few] = others[few]
            # One matrix product costs less than gathering each query's candidates.
            score = np.where(allowed, q_unit[part] @ v_unit.T, -np.inf)
            worst = -np.partition(-merged(score), last, axis=1)[:, last]
            row, col = np.nonzero(allowed & (score >= worst[:, None] - 1e-12))
            x, y = q[part][row], v[col]
            exact = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
            order = np.lexsort((ids[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            once = np.sort(np.unique(np.stack([row, ids[col]]), axis=1, return_index=True)[1])
            row, col, exact = row[once], col[once], exact[once]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = rank < k
            out.append((asked[part][row[best]], ids[col[best]], exact[best]))
    columns = [np.concatenate([o[c] for o in out]) if out else [] for c in range(3)]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of the rows that can be compared.

    Vectors that are null, all zero, or hold null or non-finite components take no part,
    nor do rows without an id. Of vectors of several lengths the most frequent counts.
    """
    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
        & F.exists("vector", lambda x: x != 0)
    )
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (common["n"] if common else 0))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the ``k`` nearest found.

    Both sides have id and vector, as :func:`usable` returns them. A query is never its
    own neighbour. Ties go to the smaller vec_id; a repeated id counts once, by its best.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n_vectors // SHARD_VECTORS), min(cores, -(-n_vectors // LEAST_SHARD)), 1)
    blocks = max(-(-n_queries // BLOCK_QUERIES), 1)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own), every)

    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    held = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    found = asked.cogroup(held).applyInArrow(lambda q, v: _search(q, v, k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str, every: int = 50, k: int = 5) -> DataFrame:
    """The nearest neighbours of every ``every``-th embedding among all embeddings."""
    vectors = usable(read_columns(spark, base, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    return nearest_neighbours(vectors.where(F.col("id") % every == 0), vectors, k)
