"""How often and how heavily a card was used shortly before each of its transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean

HOUR = 3_600_000_000
DAY = 24 * HOUR


def prior_use(txns: DataFrame) -> DataFrame:
    """Counts, amounts and distance of each card's earlier transactions, per distinct txn_id.

    Transactions of one instant don't count for each other; missing amounts count 0. Each card's
    transactions are first added up per instant, so the window of a card that holds a large
    share of all rows has no more rows than there are instants, and every sum within a time span
    is a difference of two running totals.
    """
    rows = txns.select(
        "txn_id",
        "card_id",
        F.round(F.col("Time") * 1_000_000).cast("bigint").alias("at"),
        F.coalesce(clean("Amount"), F.lit(0.0)).cast("decimal(18,2)").alias("amount"),
    ).dropDuplicates(["txn_id"])
    instants = rows.groupBy("card_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    card = Window.partitionBy("card_id").orderBy("at")

    def within(name: str, span: int) -> Column:
        before = F.sum(name).over(card.rangeBetween(Window.unboundedPreceding, -1))
        older = F.sum(name).over(card.rangeBetween(Window.unboundedPreceding, -span - 1))
        return F.coalesce(before, F.lit(0)) - F.coalesce(older, F.lit(0))

    used = instants.select(
        "card_id",
        "at",
        within("n", HOUR).alias("prior_count_1h"),
        within("n", DAY).alias("prior_count_24h"),
        within("amount", DAY).cast("decimal(18,2)").alias("prior_amount_24h"),
        ((F.col("at") - F.lag("at").over(card)) / 1_000_000).alias("seconds_since_previous"),
    )
    return rows.select("txn_id", "card_id", "at").join(used, ["card_id", "at"]).select(
        "txn_id", "card_id", "prior_count_1h", "prior_count_24h", "prior_amount_24h", "seconds_since_previous"
    )
