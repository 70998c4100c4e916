"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, personal values become
pseudonyms, sources are mixed to their target weights, and the result is packed for training.
Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudscope.llm import documents_dedup, mixing, packing, pseudonyms, toxicity
from fraudscope.llm.corpus import DOCUMENT_COLUMNS, read_table
from fraudscope.session import remove_finished, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return documents_dedup.without_near_duplicates(docs)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonyms.pseudonymise(docs, key="corpus-1").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat_to_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Python workers are shared by all stages, so this one keeps less in them than it does alone.
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, known_words=100_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_values),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each saved before the next one reads it.

    What a stage wrote is deleted when the next one has finished; the last one's result stays.
    """
    folder = work_path(spark, "corpus-pipeline", fresh=True)
    docs = read_table(spark, sf_dir, "documents")
    before = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_finished(spark, folder, before)
        before = name
    return docs
