"""Per-class distributions of the feature columns: histograms, kernel densities and the
two-sample Kolmogorov-Smirnov distance.

Per-(class, column) statistics are a small table, computed once. Kernels and counts per range of
values are added up inside each task, so that what is shuffled doesn't grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean
from fraudscope.operators.ordered import join_saved
from fraudscope.operators.profile import long_values
from fraudscope.session import cut_lineage

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Ranges of values that are counted per column in one pass over the rows.
RANGES = 4096

# Exact distances shuffle at most this share of a value per row, or these many values of a small table.
SHUFFLED_SHARE, SHUFFLED_VALUES = 0.25, 2_000


def histogram(
    df: DataFrame, columns: Sequence[str], bins: Mapping[int, int], label: str = "Class"
) -> DataFrame:
    """Equal-width density histogram per (class, column) over that class's own range.

    ``bins`` maps a class to its bin count k. x falls in bin floor((x - lo) / width)
    with hi in bin k - 1; every bin 0..k-1 is reported, empty ones with count 0, and
    density = count / (n * width). A constant column gives one bin with NULL density.
    """
    values = long_values(df.filter(F.col(label).isin(list(bins))), columns, keep=[label])
    k_expr = F.lit(None).cast("int")
    for c, k in bins.items():
        k_expr = F.when(F.col(label) == c, F.lit(int(k))).otherwise(k_expr)
    stats = values.groupBy(label, "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).withColumn("k", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(k_expr))
    stats = cut_lineage(stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("k")))
    staged = join_saved(values, stats.select(label, "name", "lo", "width", "k"), [label, "name"])
    bin_of = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int"), F.col("k") - 1)
    )
    counts = staged.groupBy(label, "name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(label, "name", "n", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    out = grid.join(counts, on=[label, "name", "bin"], how="left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    bin_lo = F.col("lo") + F.col("bin") * F.col("width")
    density = F.when(F.col("width") == 0, F.lit(None).cast("double")).otherwise(
        count / (F.col("n") * F.col("width"))
    )
    return out.select(
        F.col(label),
        "name",
        F.col("bin").cast("int"),
        bin_lo.alias("bin_lo"),
        (bin_lo + F.col("width")).alias("bin_hi"),
        count.alias("count"),
        density.alias("density"),
    )


def kernel_density(
    df: DataFrame, columns: Sequence[str], label: str = "Class", points: int = 100
) -> DataFrame:
    """Gaussian kernel density per (class, column) on an even grid of ``points`` points.

    Bandwidth h = s * n^(-1/5) (s the sample stddev); the grid runs from min - 3h to
    max + 3h, ends included. Each task adds up the kernels of its rows, so it hands on at most
    ``points`` rows per class and column. Pairs with n < 2 or s = 0 give no rows.
    """
    stats = (
        long_values(df.filter(F.col(label).isNotNull()), columns, keep=[label])
        .groupBy(label, "name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("g0", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", ((F.col("hi") + 3 * F.col("h")) - F.col("g0")) / F.lit(float(points - 1)))
    )
    stats = cut_lineage(stats)
    # One row per class and column.
    grids = {(r[label], r["name"]): (r.g0 + np.arange(points) * r.step, r.h) for r in stats.collect()}

    def add_kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for rows in batches:
            for group, mine in rows.groupby(label, sort=False):
                for name in columns:
                    if (group, name) not in grids:
                        continue
                    grid, h = grids[group, name]
                    x = mine[name].to_numpy(float, na_value=np.nan)
                    z = (grid - x[~np.isnan(x), None]) / h
                    sums[group, name] = sums.get((group, name), 0.0) + np.exp(-z * z / 2.0).sum(0)
        for (group, name), k in sums.items():
            yield pd.DataFrame({label: group, "name": name, "point": np.arange(points, dtype=np.int32), "k": k})

    values = df.filter(F.col(label).isNotNull()).select(label, *[clean(c).cast("double").alias(c) for c in columns])
    kind = df.schema[label].dataType.simpleString()
    partial = values.mapInPandas(add_kernels, f"`{label}` {kind}, name string, point int, k double")
    sums = partial.groupBy(label, "name", "point").agg(F.sum("k").alias("k"))
    return join_saved(sums, stats, [label, "name"]).select(
        F.col(label),
        "name",
        "point",
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"),
    )


def _rank_by_distance(per_column: DataFrame, columns: Sequence[str]) -> DataFrame:
    """rank 1 for the largest distance, ties by column position, NULL last (28-row table)."""
    position = F.lit(None).cast("int")
    for i, c in enumerate(columns):
        position = F.when(F.col("name") == c, F.lit(i)).otherwise(position)
    w = Window.orderBy(F.desc_nulls_last("ks"), position)
    return per_column.withColumn("rank", F.row_number().over(w).cast("int"))


def _split(low: float, high: float, parts: int) -> np.ndarray:
    """Cuts a range of values evenly, and again evenly among the numbers that doubles can hold.

    The second way makes progress wherever the values lie, within 64 bits.
    """
    even = np.linspace(low, high, parts + 1) if math.isfinite(high - low) else np.array([low, high])
    bits = np.array([low, high]).view(np.int64)
    first, last = (int(x) for x in bits ^ ((bits >> 63) & np.int64(0x7FFFFFFFFFFFFFFF)))
    steps = np.array([first + (last - first) * k // parts for k in range(1, parts)], np.int64)
    among = (steps ^ ((steps >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))).view(np.float64)
    return np.concatenate([even, among])


def _per_range(columns: Sequence[str], edges: list[np.ndarray]):
    """Per column and range, counts of both classes and the least and largest value, for one task's rows.

    Range k holds the values above edge k - 1 up to edge k.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros((2, len(e) + 1), np.int64) for e in edges]
        ends = [np.stack([np.full(len(e) + 1, np.inf), np.full(len(e) + 1, -np.inf)]) for e in edges]
        for rows in batches:
            fraud = rows["_positive"].to_numpy(bool)
            for i, name in enumerate(columns):
                x = rows[name].to_numpy(float, na_value=np.nan)
                for side, mine in enumerate((x[fraud], x[~fraud])):
                    mine = np.sort(mine[~np.isnan(mine)])
                    if not len(mine):
                        continue
                    at = np.concatenate([[0], np.searchsorted(mine, edges[i], side="right"), [len(mine)]])
                    used = np.flatnonzero(np.diff(at))
                    counts[i][side] += np.diff(at)
                    ends[i][0][used] = np.minimum(ends[i][0][used], mine[at[used]])
                    ends[i][1][used] = np.maximum(ends[i][1][used], mine[at[used + 1] - 1])
        for i, (count, end) in enumerate(zip(counts, ends, strict=True)):
            used = np.flatnonzero(count.sum(0))
            yield pd.DataFrame({
                "i": np.int32(i), "k": used.astype(np.int32), "c1": count[0][used], "c0": count[1][used],
                "low": end[0][used], "high": end[1][used],
            })

    return run


def _open_values(columns: Sequence[str], edges: list[np.ndarray], wanted: list[np.ndarray]):
    """The values of one task's rows that lie in wanted ranges, with both classes' counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            fraud = rows["_positive"].to_numpy(bool)
            for i, name in enumerate(columns):
                x = rows[name].to_numpy(float, na_value=np.nan)
                k = np.searchsorted(edges[i], x)
                mine = np.flatnonzero(~np.isnan(x) & np.isin(k, wanted[i]))
                yield pd.DataFrame({
                    "i": np.int32(i), "k": k[mine].astype(np.int32), "value": x[mine],
                    "c1": fraud[mine].astype(np.int64), "c0": (~fraud[mine]).astype(np.int64),
                })

    return run


def ks_distance(
    df: DataFrame, columns: Sequence[str], label: str = "Class", positive=1, negative=0
) -> DataFrame:
    """Exact two-sample Kolmogorov-Smirnov distance between the classes, per column.

    ks = max over t of |F_pos(t) - F_neg(t)|, where the empirical distribution functions jump.
    Both classes are counted per range of values, which gives the distance at the ranges' ends
    and the most it can reach inside. Only ranges that could hold a larger distance are cut
    finer and counted again. What is left after that, a small share of the values, is shuffled
    and ordered. NULL when either class has no values. Output: name, ks, n_fraud, n_normal, rank.
    """
    rows = df.filter(F.col(label).isin([positive, negative])).select(
        (F.col(label) == positive).alias("_positive"), *[clean(c).cast("double").alias(c) for c in columns]
    )
    # Every eighth value of a few rows cuts the first ranges, so that they hold about as many values each.
    # All rows are counted in them: how well they are cut decides only how often.
    few = np.array(rows.select(*columns).take(4 * RANGES), float).reshape(-1, len(columns))
    edges = [np.unique(np.sort(x[~np.isnan(x)])[::8]) for x in few.T]
    best, totals, left = [0.0] * len(columns), [(0, 0)] * len(columns), math.inf
    # The ranges of the count before that could hold a larger distance: at first one, with all values.
    coarse, still = [np.zeros(0)] * len(columns), [np.zeros(1, int)] * len(columns)
    while True:
        counted = rows.mapInPandas(_per_range(columns, edges), "i int, k int, c1 long, c0 long, low double, high double")
        counted = counted.groupBy("i", "k").agg(
            F.sum("c1").alias("c1"), F.sum("c0").alias("c0"), F.min("low").alias("low"), F.max("high").alias("high")
        ).toPandas().sort_values(["i", "k"])
        finer, wanted, before, remaining = list(edges), [np.zeros(0, int)] * len(columns), [], 0
        for i, mine in counted.groupby("i"):
            c1, c0 = mine["c1"].to_numpy(), mine["c0"].to_numpy()
            n1, n0 = int(c1.sum()), int(c0.sum())
            totals[i] = (n1, n0)
            if not n1 or not n0:
                continue
            f1, f0 = np.cumsum(c1) / n1, np.cumsum(c0) / n0
            best[i] = max(best[i], float(np.abs(f1 - f0).max()))
            # Where only one class jumps, or only one value lies, the ends are the extremes.
            most = np.maximum(f1 - (np.cumsum(c0) - c0) / n0, f0 - (np.cumsum(c1) - c1) / n1)
            low, high = mine["low"].to_numpy(), mine["high"].to_numpy()
            may = (most > best[i] - 1e-15) & (c1 > 0) & (c0 > 0) & (low < high)
            # What was ruled out is counted in wide ranges now, whose ends tell less than before.
            may = np.flatnonzero(may & np.isin(np.searchsorted(coarse[i], low), still[i]))
            k = mine["k"].to_numpy()[may]
            wanted[i] = k
            remaining += int((c1 + c0)[may].sum())
            before += [(int(i), int(a), int(b), int(c)) for a, b, c in zip(k, (np.cumsum(c1) - c1)[may], (np.cumsum(c0) - c0)[may])]
            parts = max(2, RANGES // 2 // max(1, len(may)))
            # Edges below and above each of these ranges stay, so that it can be told from the rest.
            kept = edges[i][np.unique(np.concatenate([k - 1, k]).clip(0, len(edges[i]) - 1))]
            finer[i] = np.unique(np.concatenate([kept, *(_split(low[m], high[m], parts) for m in may)]))
        limit = max(SHUFFLED_SHARE * max(map(sum, totals)), SHUFFLED_VALUES)
        if remaining <= limit or remaining > 0.9 * left:
            break
        coarse, still, edges, left = edges, wanted, finer, remaining
    if before:
        inside = rows.mapInPandas(_open_values(columns, edges, wanted), "i int, k int, value double, c1 long, c0 long")
        inside = inside.groupBy("i", "k", "value").agg(F.sum("c1").alias("c1"), F.sum("c0").alias("c0"))
        upto = Window.partitionBy("i", "k").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        # At most one row per range.
        earlier = F.broadcast(df.sparkSession.createDataFrame(before, "i int, k int, b1 long, b0 long"))
        sizes = df.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(totals)], "i int, n1 long, n0 long")
        summed = inside.withColumns({"s1": F.sum("c1").over(upto), "s0": F.sum("c0").over(upto)})
        gap = F.expr("abs(try_divide(double(s1 + b1), n1) - try_divide(double(s0 + b0), n0))")
        for r in summed.join(earlier, ["i", "k"]).join(F.broadcast(sizes), "i").groupBy("i").agg(F.max(gap)).collect():
            best[r[0]] = max(best[r[0]], r[1])
    out = [(c, best[i] if min(totals[i]) else None, *totals[i]) for i, c in enumerate(columns)]
    return _rank_by_distance(df.sparkSession.createDataFrame(out, "name string, ks double, n_fraud long, n_normal long"), columns)


def approx_ks_distance(
    df: DataFrame,
    columns: Sequence[str],
    label: str = "Class",
    positive=1,
    negative=0,
    points: int = 1000,
    relative_error: float = 0.0005,
) -> DataFrame:
    """KS distance from per-class quantile summaries (bounded memory, one pass).

    Each class's distribution function is read off ``points + 1`` approximate quantiles;
    the distance is taken over the union of both grids. The error is at most about
    1 / points plus twice the summaries' rank error.
    """
    probs = [i / points for i in range(points + 1)]
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    rows = (
        df.filter(F.col(label).isin([positive, negative]))
        .groupBy(label)
        .agg(*[F.percentile_approx(clean(c), probs, accuracy).alias(c) for c in columns])
        .collect()
    )
    by_class = {r[label]: r for r in rows}
    out = []
    for c in columns:
        q1 = by_class.get(positive)
        q0 = by_class.get(negative)
        a = None if q1 is None or q1[c] is None else np.asarray(q1[c], dtype=float)
        b = None if q0 is None or q0[c] is None else np.asarray(q0[c], dtype=float)
        if a is None or b is None:
            out.append((c, None))
            continue
        grid = np.union1d(a, b)
        fa = np.searchsorted(a, grid, side="right") / len(a)
        fb = np.searchsorted(b, grid, side="right") / len(b)
        out.append((c, float(np.max(np.abs(fa - fb)))))
    per = df.sparkSession.createDataFrame(out, "name string, ks double")
    return _rank_by_distance(per, columns).select("name", "ks", "rank")
