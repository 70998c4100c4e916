"""Feature preparation: complete-row filter, scaling, feature arrays and category indexing.

Scalers are fitted with one aggregate (a few numbers reach the driver) and applied as
literal arithmetic, so applying them is a narrow projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import all_present, clean, hour_of_day
from fraudscope.schema import MODEL_FEATURES, REQUIRED_FOR_MODEL, V_COLUMNS


@dataclass(frozen=True)
class ScalerFit:
    """Per-column centre and scale fitted on some rows."""

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]

    def column(self, name: str, centre: bool = True) -> Column:
        i = self.columns.index(name)
        mean, scale = self.means[i], self.scales[i]
        x = clean(name).cast("double")
        if scale is None or scale == 0.0:
            return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        shifted = x - F.lit(mean) if centre else x
        return shifted / F.lit(scale)


def fit_standard(df: DataFrame, columns: Sequence[str], sample_std: bool = False) -> ScalerFit:
    """Mean and standard deviation (population by default) of present values per column."""
    std = F.stddev_samp if sample_std else F.stddev_pop
    aggs = []
    for c in columns:
        x = clean(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), std(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return ScalerFit(
        tuple(columns),
        tuple(row[f"m_{c}"] for c in columns),
        tuple(row[f"s_{c}"] for c in columns),
    )


def standardize(df: DataFrame, fit: ScalerFit, suffix: str = "_scaled") -> DataFrame:
    """(x - mean) / population stddev per fitted column; a constant column becomes 0."""
    return df.select("*", *[fit.column(c).alias(f"{c}{suffix}") for c in fit.columns])


def with_model_columns(df: DataFrame) -> DataFrame:
    """Add Hour and a double label from Class."""
    return df.withColumn("Hour", hour_of_day("Time")).withColumn("label", F.col("Class").cast("double"))


def complete_rows(df: DataFrame, required: Sequence[str] = REQUIRED_FOR_MODEL) -> DataFrame:
    """Rows whose Amount and V1..V28 are all present (not NULL, not NaN)."""
    return df.filter(all_present(required))


def left_out(df: DataFrame, required: Sequence[str] = REQUIRED_FOR_MODEL) -> DataFrame:
    """One row: ``n_rows``, and ``n_left_out`` of them that a model input leaves out for missing values."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~all_present(required)).alias("n_left_out"))


def feature_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def feature_matrix(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """key, label and the 30 unscaled features V1..V28, Amount, Hour of complete rows."""
    rows = with_model_columns(complete_rows(df))
    return rows.select(key, "label", feature_array(MODEL_FEATURES).alias("features"))


def vector_groups(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """key, label, feature1 = [Amount, Hour] and feature2 = [V1..V28] of complete rows."""
    rows = with_model_columns(complete_rows(df))
    return rows.select(
        key, "label", feature_array(["Amount", "Hour"]).alias("feature1"), feature_array(V_COLUMNS).alias("feature2")
    )


def fit_unit_scale(df: DataFrame, columns: Sequence[str] = ("Amount", "Hour")) -> ScalerFit:
    """Sample standard deviation per column, for scaling without centring."""
    return fit_standard(df, columns, sample_std=True)


def scaled_pair(fit: ScalerFit) -> Column:
    """[Amount / s_amount, Hour / s_hour] with a zero-deviation slot set to 0."""
    return F.array(*[fit.column(c, centre=False) for c in fit.columns])


def assembled(df: DataFrame, fit: ScalerFit, key: str = "txn_id") -> DataFrame:
    """key, label and features = [Amount / s_a, Hour / s_h, V1..V28] of complete rows."""
    rows = with_model_columns(complete_rows(df))
    return rows.select(
        key, "label", F.concat(scaled_pair(fit), feature_array(V_COLUMNS)).alias("features")
    )


def index_categoricals(
    df: DataFrame, features: str = "features", max_categories: int = 4, key: str = "txn_id"
) -> DataFrame:
    """Recode slots with at most ``max_categories`` distinct values as 0..k-1 in ascending
    value order; other slots pass through.

    The distinct values are found by ``VectorIndexer``, which keeps at most
    ``max_categories + 1`` values per slot in each task, so memory stays bounded.
    Returns key, ``indexed_features`` and ``categorical_slots`` (same on every row).
    """
    vectors = df.select(key, array_to_vector(F.col(features)).alias("_vec"), features)
    model = VectorIndexer(inputCol="_vec", outputCol="_indexed", maxCategories=max_categories).fit(vectors)
    maps = model.categoryMaps
    width = model.numFeatures
    slots = []
    for j in range(width):
        x = F.col(features)[j]
        if j in maps:
            ordered = sorted(maps[j].keys())
            expr = F.lit(None).cast("double")
            for idx, value in reversed(list(enumerate(ordered))):
                expr = F.when(x == F.lit(float(value)), F.lit(float(idx))).otherwise(expr)
            slots.append(expr)
        else:
            slots.append(x)
    categorical = sorted(maps.keys())
    return df.select(
        key,
        F.array(*slots).alias("indexed_features"),
        F.array(*[F.lit(int(j)) for j in categorical]).cast("array<int>").alias("categorical_slots"),
    )
