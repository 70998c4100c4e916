"""Reproducible balancing, sampling, splitting and fold assignment.

Randomness comes from a keyed hash of the row key (``keyed_uniform``), never from a
partition-dependent generator, so every result is fixed by the seed and does not change
with partitioning, row order or task retries. Each purpose (sample, split, fold) uses
its own hash stream; sharing one would correlate the steps.

Exact sizes (undersampling, exact split, folds) need ranks; those use the bucketed
helpers in ``ordered`` so that no task holds a whole class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import keyed_uniform
from fraudscope.operators.ordered import is_small, join_small, running_totals, uniform_rank
from fraudscope.session import cut_lineage

DEFAULT_SEED = 1234

# Ranges of the uniform draw that are counted to find where an exact sample ends.
DRAW_RANGES = 65_536


def class_counts(df: DataFrame, label: str = "Class") -> dict:
    """Row count per class value; a small dictionary (one entry per class)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def undersample(
    df: DataFrame,
    label: str = "Class",
    key: str = "txn_id",
    positive=1,
    negative=0,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
    distinct: bool = False,
) -> DataFrame:
    """Every positive row plus exactly min(n_pos, n_neg) negative rows drawn without
    replacement; rows of other classes are dropped.

    With ``distinct``, rows that share a key are copies and count as one. Negative rows are
    taken in the order of their keyed draw. One narrow pass counts them per range of the
    draw; a second pass saves only the positives and the ranges up to the one in which the
    sample ends, and only that last range is sorted. So copies are removed from about as many
    rows as the sample has, not from the whole table.
    """
    draw = keyed_uniform(key, purpose, seed)
    spot = F.when(F.col(label) == negative, F.floor(draw * DRAW_RANGES)).otherwise(F.lit(-1))
    labelled = df.filter(F.col(label).isin(positive, negative))
    narrow = labelled.select(key, label)
    if distinct:
        narrow = narrow.dropDuplicates([key])
    sizes = {r.spot: r.n for r in narrow.groupBy(spot.alias("spot")).agg(F.count(F.lit(1)).alias("n")).collect()}
    left = sizes.pop(-1, 0)
    for last in sorted(sizes):
        if sizes[last] >= left:
            break
        left -= sizes[last]
    else:
        last = DRAW_RANGES
    near = labelled.filter(spot <= last)
    near = cut_lineage(near.dropDuplicates([key]) if distinct else near)
    return near.filter(spot < last).unionByName(near.filter(spot == last).orderBy(draw, key).limit(left))


def balancing_fractions(df: DataFrame, label: str = "Class", positive=1, negative=0) -> dict:
    """All positives and a share n_pos / n_neg of negatives."""
    counts = class_counts(df, label)
    n_pos, n_neg = counts.get(positive, 0), counts.get(negative, 0)
    return {positive: 1.0, negative: (n_pos / n_neg) if n_neg else 0.0}


def stratified_sample(
    df: DataFrame,
    fractions: Mapping | None = None,
    label: str = "Class",
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
    distinct: bool = False,
) -> DataFrame:
    """Keep each row with its class's probability; classes without a fraction are dropped.

    By default positives are all kept and negatives with probability n_pos / n_neg,
    giving an approximately balanced sample. Copies of one key are drawn independently:
    only keys that repeat are shuffled to number their copies. With ``distinct``, rows that
    share a key count as one, and only the sample is searched for copies.
    """
    if fractions is None:
        fractions = balancing_fractions(df.select(key, label).dropDuplicates([key]) if distinct else df, label)
    threshold = F.lit(None).cast("double")
    for value, fraction in fractions.items():
        threshold = F.when(F.col(label) == value, F.lit(float(fraction))).otherwise(threshold)
    if distinct:
        return df.filter(keyed_uniform(key, purpose, seed) < threshold).dropDuplicates([key])
    repeated = cut_lineage(df.groupBy(key).count().filter("count > 1").select(key))
    few = F.broadcast(repeated) if is_small(repeated) else repeated
    single = df.join(few, key, "left_anti").select(df.columns).filter(keyed_uniform(key, purpose, seed) < threshold)
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    copies = df.join(few, key, "left_semi").select(*df.columns, copy.alias("_copy"))
    own_draw = keyed_uniform(F.concat_ws("#", F.col(key), F.nullif("_copy", F.lit(1))), purpose, seed)
    return single.unionByName(copies.filter(own_draw < threshold).drop("_copy"))


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    names: Sequence[str] = ("train", "test"),
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
    purpose: str = "split",
    out: str = "split",
) -> DataFrame:
    """Label each row with one part, chosen independently with probability proportional to its weight."""
    total = float(sum(weights))
    u = keyed_uniform(key, purpose, seed)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    part = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        part = F.when(u < F.lit(edge), F.lit(name)).otherwise(part)
    return df.withColumn(out, part)


def exact_split(
    df: DataFrame,
    train_share: float = 0.7,
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
    purpose: str = "split",
    out: str = "split",
) -> DataFrame:
    """Shuffle by the keyed hash and put exactly floor(train_share * n) rows in 'train'.

    Rows are saved once and counted per range of the draw. Only the range in which the training
    part ends is sorted; the others go to one part as a whole.
    """
    draw = keyed_uniform(key, purpose, seed)
    rows = cut_lineage(df.withColumn("_spot", F.floor(draw * DRAW_RANGES)))
    sizes = {r[0]: r[1] for r in rows.groupBy("_spot").count().collect()}
    left = int(Decimal(str(train_share)) * sum(sizes.values()))
    last = DRAW_RANGES
    for spot in sorted(sizes):
        if sizes[spot] > left:
            last = spot
            break
        left -= sizes[spot]
    whole = rows.filter(F.col("_spot") != last).withColumn(out, F.when(F.col("_spot") < last, "train").otherwise("test"))
    place = F.row_number().over(Window.partitionBy("_spot").orderBy(draw, key))
    divided = rows.filter(F.col("_spot") == last).withColumn("_place", place)
    divided = divided.withColumn(out, F.when(F.col("_place") <= left, "train").otherwise("test")).drop("_place")
    return whole.unionByName(divided).drop("_spot")


def kfold_assign(
    df: DataFrame,
    k: int = 5,
    key: str = "txn_id",
    seed: int = DEFAULT_SEED,
    purpose: str = "fold",
    out: str = "fold",
) -> DataFrame:
    """Shuffled folds 0..k-1 whose sizes differ by at most one: (rank - 1) mod k."""
    ranked = uniform_rank(df, keyed_uniform(key, purpose, seed), key, out="_rank")
    return ranked.withColumn(out, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def stratified_kfold_assign(
    df: DataFrame, k: int = 10, label: str = "Class", key: str = "txn_id", out: str = "fold"
) -> DataFrame:
    """Unshuffled folds that keep class proportions.

    Within each class its m rows, in key order, are cut into k consecutive groups: the
    first (m mod k) groups get floor(m/k) + 1 rows, the others floor(m/k). Keys must be
    unique.
    """
    ranked = running_totals(df.withColumn("_one", F.lit(1)), key, ["_one"], by=[label])
    sizes = ranked.groupBy(label).agg(F.max("cum__one").alias("_m"))
    staged = join_small(ranked, sizes, [label]).withColumn("_r", F.col("cum__one") - 1)
    q = F.floor(F.col("_m") / k)
    rem = F.col("_m") - q * k
    big = rem * (q + 1)
    fold = F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1))).otherwise(
        rem + F.floor(F.try_divide(F.col("_r") - big, q))
    )
    return staged.withColumn(out, fold.cast("int")).drop("_one", "cum__one", "_m", "_r")
