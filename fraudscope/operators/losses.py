"""What fraud took from each card, and what blocking the card at the first fraud changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean
from fraudscope.operators.ordered import join_small


def card_losses(txns: DataFrame) -> DataFrame:
    """One row per card with fraud: its fraud, the part after the first fraud, and later normal use.

    Rows that share a txn_id are copies and count once; missing amounts count 0. Transactions at
    the very time of the first fraud are not later. Only rows of cards with fraud are shuffled,
    by txn_id, so a card that holds a large share of all rows is spread over all tasks.
    """
    first = txns.filter(F.col("Class") == 1).groupBy("card_id").agg(F.min("Time").alias("first_fraud_time"))
    rows = join_small(txns.select("txn_id", "card_id", "Time", "Amount", "Class"), first, ["card_id"])
    fraud, later = F.col("Class") == 1, F.col("Time") > F.col("first_fraud_time")
    amount = F.coalesce(clean("Amount"), F.lit(0.0)).cast("decimal(18,2)")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, amount).otherwise(F.lit(0))).cast("decimal(18,2)")

    return rows.dropDuplicates(["txn_id"]).groupBy("card_id", "first_fraud_time").agg(
        F.count_if(fraud).alias("n_fraud"),
        total(fraud).alias("fraud_amount"),
        F.count_if(fraud & later).alias("later_fraud"),
        total(fraud & later).alias("later_fraud_amount"),
        F.count_if((F.col("Class") == 0) & later).alias("later_normal"),
    )
