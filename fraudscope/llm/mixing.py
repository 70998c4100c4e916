"""Mixing document sources to target weights without sorting the corpus.

Each source gets a share of the budget in proportion to its weight, but never more than a
fixed number of times its own size. What a source takes is its whole rounds of all
documents, plus the documents whose hash lies under a threshold. The threshold is found on
histograms: words per source and hash bucket show the bucket in which the budget runs out,
and only that bucket is counted again, in finer buckets. A larger budget keeps everything
that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.corpus import DOCUMENT_COLUMNS, read_table, word_count
from fraudscope.operators.ordered import join_small
from fraudscope.session import cut_lineage

# Hashes are whole numbers of 60 bits. Each step looks at 12 more bits of the bucket where
# the budget runs out; the last one takes the hashes themselves.
HASH_BITS = 60
BUCKET_SHIFTS = (48, 36, 0)

DEFAULT_WEIGHTS = (3.0, 1.0, 2.0)


def source_key(source: Column) -> Column:
    """A text without nulls that orders sources by code point, the missing source last."""
    return F.concat(F.when(source.isNull(), "1").otherwise("0"), F.coalesce(source, F.lit("")))


def document_hash(seed: int) -> Column:
    """The document's place in the mix. It covers id and text, so that rows without an id, or
    with a repeated one, still differ."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One thin row per document: ``doc_id, source, source_key, size`` (words) and ``hash``."""
    return docs.select(
        "doc_id",
        "source",
        source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        document_hash(seed).alias("hash"),
    )


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """Words that each source should give: ``source_key, source_size, target``.

    Sources in code point order take ``weights`` in turn and share ``budget_share`` of all
    words. A target stops at ``max_repeats`` times its source's size; the excess goes to the
    other sources by weight until none is above its limit. With sources ordered by limit per
    unit of weight, the level at which the rest is shared is the highest that any number of
    filled sources leaves.
    """
    if min(weights) <= 0 or budget_share > max_repeats:
        raise ValueError("weights must be above 0 and the budget within what all sources can give")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    weighted = by_source.withColumn("weight", cycle[turn % len(weights)]).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_repeats))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(budget_share))
        - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return weighted.withColumn("level", level).select(
        "source_key",
        "source_size",
        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def budget_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, its whole ``rounds`` and the hash ``threshold`` where the rest runs out.

    Documents under the threshold are taken once more; those on it (one, unless rows repeat)
    give the share ``part`` of their words. A source with no rest has threshold -1.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("rounds", rounds).select(
        "*",
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("bucket"),
    )
    state = cut_lineage(state)
    last = HASH_BITS
    for shift in BUCKET_SHIFTS:
        cells = (
            join_small(sizes, state.filter("rest > 0").select("source_key", "bucket", "rest"), ["source_key"])
            .filter(F.shiftright("hash", last) == F.col("bucket"))
            .groupBy("source_key", "rest", F.shiftright("hash", shift).alias("cell"))
            .agg(F.sum("size").alias("cell_size"))
        )
        upto = Window.partitionBy("source_key").orderBy("cell")
        found = (
            cells.withColumn("before", F.sum("cell_size").over(upto) - F.col("cell_size"))
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("cell_size") >= F.col("rest")))
            .select("source_key", "cell", "cell_size", (F.col("rest") - F.col("before")).alias("left"))
        )
        state = cut_lineage(
            state.drop("cell_size").join(found, "source_key", "left").select(
                *targets.columns,
                "rounds",
                F.coalesce("left", F.lit(0.0)).alias("rest"),
                F.coalesce("cell", F.lit(-1)).alias("bucket"),
                "cell_size",
            )
        )
        last = shift
    return state.select(
        *targets.columns,
        "rounds",
        F.col("bucket").alias("threshold"),
        F.coalesce(F.col("rest") / F.col("cell_size"), F.lit(0.0)).alias("part"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """What a mix of all sources takes from each document.

    Returns ``doc_id, source, size, source_size, target, taken`` for every row: its words, its
    source's words and target, and the words taken from it, repeats counted. Null texts and
    texts of white space have size 0 and give nothing. Rows without a source form a source of
    their own. Repeated rows share a hash and are treated alike. Other columns are left out.
    An empty table gives an empty result.
    """
    sizes = cut_lineage(document_sizes(docs, seed))
    limits = budget_thresholds(sizes, source_targets(sizes, weights, budget_share, max_repeats))
    extra = (
        F.when(F.col("hash") < F.col("threshold"), F.col("size"))
        .when(F.col("hash") == F.col("threshold"), F.round(F.col("size") * F.col("part")))
        .otherwise(0)
    )
    return join_small(sizes, limits, ["source_key"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + extra).cast("long").alias("taken"),
    )


def repeat_to_mix(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it.

    Settings are those of :func:`source_targets`. The document on the threshold is taken if at
    least half of it is due. Only the columns of documents are returned. A source without any
    word has no target and is left out.
    """
    sizes = cut_lineage(document_sizes(docs, seed))
    limits = budget_thresholds(sizes, source_targets(sizes, **settings)).select(
        "source_key", "rounds", "threshold", "part"
    )
    placed = docs.select(
        *DOCUMENT_COLUMNS, source_key(F.col("source")).alias("source_key"), document_hash(seed).alias("hash")
    )
    once_more = (F.col("hash") < F.col("threshold")) | (
        (F.col("hash") == F.col("threshold")) & (F.col("part") >= 0.5)
    )
    copies = (F.col("rounds") + once_more.cast("int")).cast("int")
    return (
        join_small(placed, limits, ["source_key"])
        .select(*DOCUMENT_COLUMNS, F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
        .drop("copy")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 3 : 1 : 2 to 150% of all words."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")
