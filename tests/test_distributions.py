"""Distributions agree with DuckDB; histograms integrate to one; approximations stay in bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators import distributions as dist
from fraudscope.plans import distributions as d
from tests.conftest import assert_same

CASES = [
    (d.hour_amount_distribution, d.HOUR_AMOUNT_DISTRIBUTION_SQL),
    (d.feature_histogram, d.FEATURE_HISTOGRAM_SQL),
    (d.feature_density, d.FEATURE_DENSITY_SQL),
    (d.feature_separation, d.FEATURE_SEPARATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distribution_matches_sql(spark, query, sql, scale, odd_dir, mid_dir):
    folder = odd_dir if scale == "odd" else mid_dir
    assert_same(query(spark, folder), sql, folder, digits=8)


def test_histograms_integrate_to_one(spark, mid_dir):
    h = d.feature_histogram(spark, mid_dir)
    sums = h.groupBy("Class", "name").agg(F.sum(F.col("density") * (F.col("bin_hi") - F.col("bin_lo"))).alias("a"))
    for r in sums.collect():
        assert r.a == pytest.approx(1.0, abs=1e-9)
    bins = {(r.Class, r["count"]) for r in h.groupBy("Class", "name").count().collect()}
    assert bins == {(1, 50), (0, 100)}


def test_separation_ranks_and_approximation(spark, mid_dir):
    exact = {r.name: r for r in d.feature_separation(spark, mid_dir).collect()}
    approx = {r.name: r for r in d.approx_feature_separation(spark, mid_dir).collect()}
    assert sorted(r.rank for r in exact.values()) == list(range(1, 29))
    for name, r in exact.items():
        assert 0.0 <= r.ks <= 1.0
        assert abs(approx[name].ks - r.ks) <= 0.02
    for a in exact.values():
        for b in exact.values():
            if abs(a.ks - b.ks) > 0.04 and a.ks > b.ks:
                assert approx[a.name].rank < approx[b.name].rank


@pytest.mark.parametrize("spread", ["even", "steep", "few"])
def test_distance_is_exact_and_shuffles_few_values(spark, spread, monkeypatch):
    # Made-up values: even ones, ones over hundreds of orders of magnitude, and many ties.
    value = {"even": "u - 0.3 * c * u * u", "steep": "exp(600 * (u - 0.5)) * (1 - 2 * (id % 2)) + c", "few": "round(9 * u) + c"}[spread]
    rows = spark.range(60_000).selectExpr("id", "int(id % 50 = 0) c", "(hash(id) & 16777215) / 16777216D u").selectExpr(
        "c AS Class", f"{value} AS V1", "IF(c = 1, NULL, u) AS V2", "IF(id % 3 = 0, double('NaN'), u) AS V3"
    ).cache()
    moved = []
    inside = dist._open_values

    def watched(columns, edges, wanted):
        values = rows.select(columns).toPandas()
        moved.append(sum(np.isin(np.searchsorted(e, values[c].dropna()), w).sum() for c, e, w in zip(columns, edges, wanted, strict=True)))
        return inside(columns, edges, wanted)

    monkeypatch.setattr(dist, "_open_values", watched)
    got = {r.name: r.ks for r in dist.ks_distance(rows, ["V1", "V2", "V3"]).collect()}
    for name in ("V1", "V3"):
        data = rows.select("Class", name).toPandas().dropna()
        a, b = (np.sort(data.loc[data.Class == c, name]) for c in (1, 0))
        at = np.unique(data[name])
        gaps = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b))
        assert got[name] == pytest.approx(gaps.max(), abs=1e-15)
    assert got["V2"] is None
    assert sum(moved) < 60_000


def similar_classes(spark, names):
    """Made-up values: the classes hardly differ, and a few values lie far away from the others."""
    u = "((hash(id, '{0}') & 16777215) + 1) / 16777217D"
    return spark.range(40_000).selectExpr(
        "int(id % 40 = 0) AS Class",
        *[f"ln({u.format(c)} / (1 - {u.format(c)})) * IF(id % 5000 = 7, 500, 1) AS {c}" for c in names],
    )


def test_distance_reads_the_rows_twice(spark):
    names = [f"V{i}" for i in range(1, 9)]
    rows = similar_classes(spark, names)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    dist.ks_distance(rows.mapInPandas(count, rows.schema), names).collect()
    # Twice all of them, and before that some to begin with.
    assert 40_000 < read.value <= 3 * 40_000


def test_distance_is_exact_for_missing_infinite_and_ordered_values(spark):
    # Made-up rows in the order of V1; V3 is missing in all of them.
    rows = spark.range(50_000).selectExpr(
        "int(id % 30 = 0) AS Class",
        "IF(id > 49990, double('inf'), IF(id < 9, double('-inf'), id + 0.5D)) AS V1",
        "IF(id % 7 = 0, NULL, IF(id % 11 = 0, double('NaN'), double(id * 7919 % 50021))) AS V2",
        "double(NULL) AS V3",
    )
    got = {r.name: r for r in dist.ks_distance(rows, ["V1", "V2", "V3"]).collect()}
    for name in ("V1", "V2"):
        data = rows.select("Class", name).toPandas().dropna()
        a, b = (np.sort(data.loc[data.Class == c, name]) for c in (1, 0))
        at = np.unique(data[name])
        gaps = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b))
        assert tuple(got[name])[1:4] == (pytest.approx(gaps.max(), abs=1e-15), len(a), len(b))
    assert tuple(got["V3"]) == ("V3", None, 0, 0, 3)
    assert [tuple(r)[1:4] for r in dist.ks_distance(rows.limit(0), ["V1"]).collect()] == [(None, 0, 0)]


def test_distance_does_not_reopen_ranges_that_were_ruled_out(spark, monkeypatch):
    names = [f"V{i}" for i in range(1, 9)]
    # One value in eight of very few rows, so that the first ranges are wide.
    monkeypatch.setattr(dist, "RANGES", 64)
    rows = similar_classes(spark, names).cache()
    data = rows.toPandas()
    moved = []
    inside = dist._open_values

    def watched(columns, edges, wanted):
        moved.extend(np.isin(np.searchsorted(e, data[c]), w).sum() for c, e, w in zip(columns, edges, wanted, strict=True))
        return inside(columns, edges, wanted)

    monkeypatch.setattr(dist, "_open_values", watched)
    got = {r.name: r.ks for r in dist.ks_distance(rows, names).collect()}
    for name in names:
        a, b = (np.sort(data.loc[data.Class == c, name]) for c in (1, 0))
        at = np.unique(data[name])
        gaps = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b))
        assert got[name] == pytest.approx(gaps.max(), abs=1e-15)
    assert sum(moved) <= dist.SHUFFLED_SHARE * len(data)
