"""Near-duplicate embeddings through randomly rotated binary codes.

A vector is turned by a random rotation and kept as the signs of its components, with the
factor that relates the signs to the vector. From that, an unbiased estimate of its inner
product with any other vector follows, and a bound on the estimate's error. Only pairs whose
estimate comes within the bound of the threshold are computed exactly.

Vectors meet if two of their nearest pivots are the same, so there are about as many cells as
pairs of pivots. The pivots grow with the square root of the table, and a vector meets about as
many others in a large table as in a small one. Equal vectors are one. Vectors so close to one
pivot that all of them must be links of each other form a ball: its links are counted, not
compared, so a dense group of any size costs its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.components import components
from fraudscope.llm.corpus import read_table
from fraudscope.llm.tiles import first_reached, limited, tiled
from fraudscope.llm.vectors import matrix, usable_vectors, vector_sample
from fraudscope.session import cut_lineage

# Pivots are rows of a sample of this size, and at least so many if the sample holds them.
SAMPLE_ROWS = 4096
PIVOTS = 512
# Of 3,000 pairs with cosine 0.905 in random directions, 99.4 % have two of 8 nearest pivots in common.
NEAREST_PIVOTS = 8
BLOCK_ROWS = 1024

# Errors of an estimate beyond this many standard errors are as good as impossible.
CONFIDENCE = 5.0


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of rotated unit vectors, packed, and their inner products with the vectors."""
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(turned.shape[1])


def estimates(signs: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded vectors with full ones, and the coded ones' error bounds."""
    dimension = turned.shape[1]
    bits = np.unpackbits(signs, axis=1, count=dimension).astype(np.float32) * 2 - 1
    products = bits @ turned.astype(np.float32).T / (math.sqrt(dimension) * factors.astype(np.float32))[:, None]
    return products, CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(dimension - 1, 1))


def spread_pivots(sample: np.ndarray, most: int, apart: float) -> np.ndarray:
    """Up to ``most`` rows of the sample, none closer to an earlier one than the cosine ``apart``."""
    chosen = sample[:0]
    for row in sample:
        if len(chosen) == most:
            break
        if not len(chosen) or (chosen @ row).max() < apart:
            chosen = np.vstack([chosen, row])
    return chosen


def first_shared(a: np.ndarray, b: np.ndarray, pivots: int) -> np.ndarray:
    """The first cell that rows of two sorted pivot lists have in common, -1 if there is none."""
    common = (a[:, :, None] == b[:, None, :]).any(2)
    each = np.arange(len(a))
    first = common.argmax(1)
    enough = common.sum(1) >= min(2, a.shape[1])
    common[each, first] = a.shape[1] == 1
    return np.where(enough, a[each, first] * pivots + a[each, common.argmax(1)], -1)


def linked_vectors(table: DataFrame, threshold: float = 0.9, nearest_pivots: int = NEAREST_PIVOTS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (``vec_id, embedding``).

    Two vectors are linked if their cosine, in double precision, is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    vec_id in reach, the vector's own included, and ``kept`` marks it. Vectors that are null,
    zero, of another length than most, or hold null or non-finite components have no links. Rows
    without a vec_id have no links and are kept. Other columns are left out; an empty table
    gives an empty result.
    """
    vectors = usable_vectors(table)
    sample = vector_sample(vectors, SAMPLE_ROWS)
    dimension = sample.shape[1]
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    turn = rotation(dimension)
    angle = math.acos(threshold)
    # Two vectors within half the angle of a pivot are links; one beyond one and a half has none of them.
    inside, near = math.cos(angle / 2) + 1e-12, math.cos(min(1.5 * angle, math.pi)) - 1e-12
    # Pivots keep apart, so that links share cells in dense regions too.
    centres = spread_pivots(sample, max(PIVOTS, math.isqrt(vectors.count())), near)
    cells = min(nearest_pivots, len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["embedding"], dimension)
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            close = rows @ centres.T
            best = np.sort(np.argpartition(-close, cells - 1, axis=1)[:, :cells], axis=1)
            home = close.argmax(1)
            ball = np.where(close.max(1, initial=-1) >= inside, home, -1)
            outside = (close >= near) & (np.arange(len(centres)) != ball[:, None])
            signs, factors = codes(rows @ turn)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"], batch["n"], batch["embedding"], pa.array(ball), pa.array(list(best), pa.list_(pa.int64())),
                    pa.array([np.flatnonzero(x) for x in outside], pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in signs], pa.binary()), pa.array(factors),
                ],
                ["vec_id", "n", "embedding", "ball", "cells", "near_balls", "signs", "factor"],
            )

    fits = vectors.filter(F.size("embedding") == dimension)
    distinct = cut_lineage(fits.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")))
    placed = cut_lineage(distinct.select("vec_id", "n", "embedding").mapInArrow(
        place,
        "vec_id long, n long, embedding array<double>, ball long, cells array<long>, near_balls array<long>, "
        "signs binary, factor double",
    ))
    # At most one row per pivot each.
    balls = cut_lineage(placed.filter("ball >= 0").groupBy("ball").agg(F.min("vec_id").alias("first"), F.sum("n").alias("size")))
    crowded = [r[0] for r in placed.select(F.explode("near_balls").alias("b")).distinct().collect()]
    compared = placed.filter((F.col("ball") < 0) | F.col("ball").isin(crowded)) if crowded else placed.filter("ball < 0")

    # A cell is a pair of pivots, or the only pivot there is.
    pairs = (
        f"flatten(transform(cells, (a, i) -> transform(slice(cells, i + {min(cells, 2)}, {cells}), b -> a * {len(centres)} + b)))"
    )
    members = compared.select("*", F.explode(F.expr(pairs)).alias("cell"))

    def compare(tiles: pa.Table) -> pa.Table:
        """Links within each tile of a group of tiles."""
        tiles = tiles.take(pa.array(np.argsort(tiles["cell"].to_numpy(), kind="stable")))
        rows = matrix(tiles["embedding"], dimension)
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        turned = rows @ turn
        ids, n, ball, cell, block = (tiles[c].to_numpy() for c in ("vec_id", "n", "ball", "cell", "block"))
        own, factors = matrix(tiles["cells"], cells), tiles["factor"].to_numpy()
        signs = np.frombuffer(b"".join(tiles["signs"].to_pylist()), np.uint8).reshape(len(ids), -1)
        across = tiles["x"][0].as_py() != tiles["y"][0].as_py()
        found = []
        ends = [*(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for start, end in zip([0, *ends], ends, strict=False):
            if end - start < 2:
                continue
            tile = slice(start, end)
            guess, error = estimates(signs[tile], factors[tile], turned[tile])
            a, b = np.nonzero(np.triu(guess + error[:, None] >= threshold, 1))
            a, b = a + start, b + start
            open_pairs = (ball[a] != ball[b]) | (ball[a] < 0)
            if across:
                open_pairs &= block[a] != block[b]
            a, b = a[open_pairs], b[open_pairs]
            sure = np.empty(len(a), bool)
            for k in range(0, len(a), 1 << 16):
                i, j = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
                # A pair that shares several cells counts in the first of them.
                sure[k : k + (1 << 16)] = ((rows[i] * rows[j]).sum(1) >= threshold) & (
                    first_shared(own[i], own[j], len(centres)) == cell[start]
                )
            if not sure.any():
                continue
            linked = np.zeros((end - start, end - start), bool)
            linked[a[sure] - start, b[sure] - start] = True
            linked |= linked.T
            touched = np.flatnonzero(linked.any(1))
            found.append((ids[tile][touched], ids[tile][first_reached(linked)[touched]], linked[touched].astype(np.int64) @ n[tile]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["vec_id", "first", "links"], columns, strict=True)))

    # Most cells hold few rows, so whole cells share a group; the tiles of a crowded one are groups of their own.
    groups = max(1, compared.count() * cells * (cells - 1) // 2 // BLOCK_ROWS)
    shared = F.when(F.col("y") == 0, F.pmod(F.xxhash64("cell"), F.lit(groups))).otherwise(F.col("cell"))
    found = tiled(members, "cell", "vec_id", BLOCK_ROWS).withColumn("tiles", shared).groupBy("tiles", "x", "y").applyInArrow(
        compare, "vec_id long, first long, links long"
    )
    found = cut_lineage(found)
    in_ball = limited(placed.select("vec_id", "n", "ball"), balls, "ball", "left")
    direct = (
        in_ball.select("vec_id", (F.coalesce("size", "n") - 1).alias("links"))
        .union(found.select("vec_id", "links")).groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    )
    copies = limited(
        fits, cut_lineage(distinct.filter("n > 1").select("embedding", F.col("vec_id").alias("first"))), "embedding"
    ).select("vec_id", "first")
    edges = (
        found.select("vec_id", "first").union(in_ball.filter("first is not null").select("vec_id", "first")).union(copies)
        .toDF("a", "b")
    )
    counted = direct.join(copies.select(F.col("vec_id").alias("copy"), F.col("first").alias("vec_id")), "vec_id", "left")
    links = cut_lineage(counted.select(F.coalesce("copy", "vec_id").alias("vec_id"), "n_links").distinct())
    reach = cut_lineage(components(edges).toDF("vec_id", "component_id"))
    whole = limited(limited(table.select("vec_id"), links, "vec_id", "left"), reach, "vec_id", "left")
    return whole.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of cosine 0.9 or more among all embeddings, and what stays of each component."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
