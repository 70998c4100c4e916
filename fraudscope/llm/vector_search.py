"""Nearest neighbours through a hierarchical k-means tree, visited best bin first.

The tree is fitted on a bounded sample and every row is put into the leaf it descends to. A
query walks the tree with a priority queue that always opens the closest cell next, and visits
as many leaves as a calibration on the sample found necessary for the recall asked for. Queries
meet the rows of a leaf in blocks of bounded size, so a leaf may hold any share of the rows.

The number of leaves grows with the square root of the table, and the share of leaves that a
query must visit shrinks as they get finer, so a query measures fewer and fewer of the rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.llm.tiles import limited
from fraudscope.llm.vectors import matrix, usable_vectors, vector_sample
from fraudscope.session import cut_lineage

# The tree is fitted on about this many rows, of which each leaf needs some.
SAMPLE_ROWS = 50_000
SAMPLE_ROWS_PER_LEAF = 12
BRANCHES = 16
CALIBRATION_QUERIES = 200
BLOCK_ROWS, BLOCK_QUERIES = 8192, 512


class KMeansTree:
    """Cells within cells: each inner node has up to ``BRANCHES`` children with a centre each."""

    def __init__(self, rows: np.ndarray, leaves: int, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.leaf_of: list[int] = []
        self.leaves = 0
        self._grow(rows, max(1, 2 * len(rows) // leaves))

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        node = len(self.centres)
        self.centres.append(rows[:0])
        self.children.append(np.zeros(0, int))
        self.leaf_of.append(-1)
        mine = self._means(rows) if len(rows) > leaf_rows else None
        if mine is None:
            self.leaf_of[node] = self.leaves
            self.leaves += 1
            return node
        centres, cell = mine
        self.centres[node] = centres
        self.children[node] = np.array([self._grow(rows[cell == k], leaf_rows) for k in range(len(centres))])
        return node

    def _means(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Lloyd's iterations; None if all rows are equal."""
        centres = np.unique(rows[self.random.permutation(len(rows))[: 4 * BRANCHES]], axis=0)
        centres = centres[self.random.permutation(len(centres))[:BRANCHES]]
        for _ in range(8):
            cell = squared_distances(rows, centres).argmin(1)
            used = np.unique(cell)
            centres = np.stack([rows[cell == k].mean(0) for k in used])
        cell = squared_distances(rows, centres).argmin(1)
        used, cell = np.unique(cell, return_inverse=True)
        return (centres[used], cell) if len(used) > 1 else None

    def descend(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf, todo = np.empty(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, mine = todo.pop()
            if self.leaf_of[node] >= 0:
                leaf[mine] = self.leaf_of[node]
                continue
            cell = squared_distances(rows[mine], self.centres[node]).argmin(1)
            todo += [(child, mine[cell == k]) for k, child in enumerate(self.children[node]) if (cell == k).any()]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf_of[node] >= 0:
                yield self.leaf_of[node]
                continue
            away = squared_distances(query[None], self.centres[node])[0]
            for distance, child in zip(away, self.children[node], strict=True):
                heapq.heappush(queue, (float(distance), int(child)))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def leaves_needed(tree: KMeansTree, rows: np.ndarray, neighbours: int, recall: float, seed: int = 1) -> int:
    """Leaves that queries must visit to find ``recall`` of their neighbours among the sample."""
    asked = np.random.default_rng(seed).permutation(len(rows))[:CALIBRATION_QUERIES]
    away = squared_distances(rows[asked], rows)
    away[np.arange(len(asked)), asked] = np.inf
    nearest = np.argpartition(away, min(neighbours, len(rows) - 1) - 1, axis=1)[:, :neighbours]
    leaf = tree.descend(rows)
    found = np.zeros(tree.leaves)
    for query, near in zip(rows[asked], nearest, strict=True):
        place = np.empty(tree.leaves, int)
        place[list(tree.visits(query))] = np.arange(tree.leaves)
        np.add.at(found, place[leaf[near]], 1)
    return int(np.searchsorted(np.cumsum(found) / found.sum(), recall)) + 1


def leaves_for(rows: int, sample_rows: int) -> int:
    """Leaves of a tree over ``rows`` rows: so many that walking the tree costs about as much as a leaf."""
    return max(1, min(math.isqrt(rows), sample_rows // SAMPLE_ROWS_PER_LEAF))


def block_of(size: Column, rows: int) -> Column:
    """A block for a row of a group of ``size`` rows, each of about ``rows`` rows."""
    return F.pmod(F.xxhash64("vec_id"), F.ceil(size / rows))


def nearest_vectors(
    table: DataFrame, queries: DataFrame, neighbours: int = 10, recall: float = 0.97, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The nearest rows of ``table`` for each row of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in
    double precision; equal distances go by vec_id. A query never finds rows of its own id, and
    a repeated row counts once.
    Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part. With fewer candidates than ``neighbours`` all found are returned;
    an empty table gives an empty result. Other columns are left out. ``recall`` is the share of
    true neighbours that the search finds, as measured on the sample the tree is fitted on.
    """
    # Copies of a row would take the places of other neighbours.
    rows = cut_lineage(usable_vectors(table).dropDuplicates())
    asked = usable_vectors(queries).dropDuplicates()
    sample = vector_sample(rows, sample_rows)
    dimension = sample.shape[1]
    tree = KMeansTree(sample, leaves_for(rows.count(), len(sample)))
    wanted = leaves_needed(tree, sample, neighbours, recall) if len(sample) > neighbours + 1 else tree.leaves

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.descend(matrix(batch["embedding"], dimension))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "embedding", "leaf"])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[leaf for leaf, _ in zip(tree.visits(q), range(wanted))] for q in matrix(batch["embedding"], dimension)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"]
            )

    fits = F.size("embedding") == dimension
    columns = "vec_id long, embedding array<double>"
    index = cut_lineage(rows.filter(fits).mapInArrow(to_leaf, columns + ", leaf long"))
    visits = cut_lineage(asked.filter(fits).mapInArrow(to_visits, columns + ", leaves array<long>"))
    visits = visits.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    sizes = cut_lineage(
        index.groupBy("leaf").agg(F.count("*").alias("n_rows")).join(
            visits.groupBy("leaf").agg(F.count("*").alias("n_queries")), "leaf"
        )
    )
    row_blocks, query_blocks = F.ceil(F.col("n_rows") / BLOCK_ROWS), F.ceil(F.col("n_queries") / BLOCK_QUERIES)
    tiles = ["leaf", "row_block", "query_block"]
    left = limited(index, sizes, "leaf").select(
        "leaf", block_of(F.col("n_rows"), BLOCK_ROWS).alias("row_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), query_blocks - 1)).alias("query_block"), "vec_id", "embedding",
    )
    right = limited(visits, sizes, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0).cast("long"), row_blocks - 1)).alias("row_block"),
        block_of(F.col("n_queries"), BLOCK_QUERIES).alias("query_block"), "vec_id", "embedding",
    )

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and queries.num_rows:
            ids, x = rows["vec_id"].to_numpy(), matrix(rows["embedding"], dimension)
            asked_ids, q = queries["vec_id"].to_numpy(), matrix(queries["embedding"], dimension)
            away = squared_distances(q, x)
            away[asked_ids[:, None] == ids] = np.inf
            last = min(neighbours, len(ids)) - 1
            # Products lose digits, so all rows near the last place are measured again exactly.
            limit = np.partition(away, last, axis=1)[:, last]
            slack = 1e-9 * (1 + (q * q).sum(1) + (x * x).sum(1).max())
            for k in range(len(q)):
                near = np.flatnonzero((away[k] <= limit[k] + slack[k]) & np.isfinite(away[k]))
                exact = np.sqrt(((x[near] - q[k]) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:neighbours]
                found.append((np.full(len(best), asked_ids[k]), ids[near][best], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    partial = left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return partial.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every row whose vec_id is divisible by 100, among all others."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(table, table.filter("vec_id % 100 = 0"))
