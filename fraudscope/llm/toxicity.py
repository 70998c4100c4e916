"""Toxicity scores of whole documents from a recurrent network over overlapping windows.

The network is fitted on the Spark driver from a bounded sample of labelled documents. Tasks
then score every window of every text, and a document's score follows from its most toxic
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import gated_network as network
from fraudscope.llm.corpus import DOCUMENT_COLUMNS, read_table
from fraudscope.llm.hashing import FOLDED, prefix_sums, range_hashes, text_blocks, word_hashes
from fraudscope.llm.tiles import limited
from fraudscope.session import cut_lineage

WINDOW, STEP = 48, 36
WIDTH, STATE, BUCKETS = 12, 12, 1 << 15

# Passes over the sample's windows; a small sample is passed more often, for as many steps.
EPOCHS, LEAST_STEPS, BATCH = 4, 200, 256

# The fit sees at most about this many documents of each label, and this many of their windows.
SAMPLE_DOCUMENTS = 3000
SAMPLE_WINDOWS = 12_000

# Characters (as bytes) that a word starts or ends with, each an input of its own.
STARTS, ENDS = (3, 5, 7), (4,)

WINDOWS_AT_ONCE = 2048

# Bytes of text scored at a time; workers keep the memory that a block once took.
BLOCK_BYTES = 1 << 18


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding numbers of all words, and the offsets of each text's words."""
    words, starts, ends, per_text = word_hashes(data, offsets)
    sums = prefix_sums(data, FOLDED)
    columns = [words]
    columns += [range_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STARTS]
    columns += [range_hashes(sums, np.maximum(ends - n, starts), ends) + np.uint64(100 + n) for n in ENDS]
    return np.stack([(x % np.uint64(BUCKETS)).astype(np.int32) for x in columns], axis=1), per_text


def windows_of(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of all windows. They cover each text; the last one ends with it."""
    counts = np.diff(per_text)
    windows = np.where(counts > WINDOW, -(-(counts - WINDOW) // STEP) + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), windows)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = np.minimum(turn * STEP, np.maximum(counts[text] - WINDOW, 0))
    return per_text[text] + first, np.minimum(counts[text], WINDOW), text


def text_features(texts: pa.Array, parameters: network.Parameters) -> np.ndarray:
    """Of each text: the logits of its most toxic and its average window, and the log of its windows."""
    out = np.zeros((len(texts), 3))
    for row, data, offsets in text_blocks(texts, BLOCK_BYTES):
        words, per_text = word_inputs(data, offsets)
        first, length, text = windows_of(per_text)
        if not len(text):
            continue
        projected = network.project(words, parameters)
        logits = np.empty(len(text), np.float32)
        for k in range(0, len(text), WINDOWS_AT_ONCE):
            part = slice(k, k + WINDOWS_AT_ONCE)
            real = np.arange(WINDOW)[:, None] < length[part]
            at = np.where(real, first[part] + np.arange(WINDOW)[:, None], 0)
            logits[part] = network.window_logits(projected, at, real, parameters)
        have, begin = np.unique(text, return_index=True)
        windows = np.diff(np.append(begin, len(text)))
        out[row + have, 0] = np.maximum.reduceat(logits, begin)
        out[row + have, 1] = np.add.reduceat(logits, begin) / windows
        out[row + have, 2] = np.log(windows)
    return out


def logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and intercept of a slightly regularised logistic fit, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1.0] * features.shape[1] + [1e-3])
    for _ in range(30):
        chance = network.sigmoid(x @ weights)
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + ridge
        weights += np.linalg.solve(bend, x.T @ (labels - chance) - ridge @ weights)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int = 0) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most about ``most`` documents of each label that may be learned from."""
    known = cut_lineage(
        labels.filter("doc_id is not null and toxic in (0, 1)").filter(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    counts = dict(known.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, most / max(counts.get(1, 0), 1)).otherwise(most / max(counts.get(0, 0), 1))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = cut_lineage(known.filter(place < share))
    rows = limited(docs.select("doc_id", "text"), chosen, "doc_id").orderBy("doc_id", "text").select("text", "toxic").toArrow()
    return rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64)


def fitted(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> tuple[network.Parameters, np.ndarray]:
    """The network and the weights that turn a text's features into its score."""
    random = np.random.default_rng(seed)
    parameters = network.new_parameters(BUCKETS, WIDTH, STATE, seed)
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return parameters, np.array([0, 0, 0, np.log(share / (1 - share))])
    # Every fifth text is kept from the network, to fit the final weights on logits like those of new texts.
    kept_back = np.arange(len(labels)) % 5 == 0
    if len(np.unique(labels[kept_back])) < 2:
        kept_back[:] = True
    final, final_labels = texts.filter(pa.array(kept_back)), labels[kept_back]
    if not kept_back.all():
        texts, labels = texts.filter(pa.array(~kept_back)), labels[~kept_back]
    chosen, real, of_text = [], [], []
    share = SAMPLE_WINDOWS / 2
    total = np.zeros(2)
    blocks = []
    for row, data, offsets in text_blocks(texts):
        words, per_text = word_inputs(data, offsets)
        first, length, text = windows_of(per_text)
        blocks.append((words, first, length, labels[row + text]))
        total += np.bincount(labels[row + text], minlength=2)
    for words, first, length, label in blocks:
        mine = random.random(len(label)) < (share / np.maximum(total, 1))[label]
        inside = np.arange(WINDOW)[:, None] < length[mine]
        chosen.append(words[np.where(inside, first[mine] + np.arange(WINDOW)[:, None], 0)])
        real.append(inside)
        of_text.append(label[mine])
    del blocks
    windows, real, label = np.concatenate(chosen, 1), np.concatenate(real, 1), np.concatenate(of_text)
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // len(label)))
    parameters = network.trained(windows, real, label, parameters, epochs, BATCH, seed=seed)
    return parameters, logistic_weights(text_features(final, parameters), final_labels)


def toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). Scores depend on the
    text alone, and documents marked ``held_out`` are never learned from. Null and empty texts
    score like a text without any toxic window. Without labels of both kinds all scores are the
    labels' smoothed share. Repeated rows are scored each; other columns are left out.
    """
    parameters, weights = fitted(*labelled_sample(docs, labels, sample_documents))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = network.sigmoid(text_features(batch["text"], parameters) @ weights[:-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(chance)], ["doc_id", "held_out", "score"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInArrow(score, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def without_toxic(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents that are not predicted toxic, with the columns of documents.

    Each row stays or goes by its own text, whatever its doc_id.
    """
    parameters, weights = fitted(*labelled_sample(docs, labels, sample_documents))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(network.sigmoid(text_features(batch["text"], parameters) @ weights[:-1] + weights[-1]) < 0.5))

    rows = docs.select(*DOCUMENT_COLUMNS)
    return rows.mapInArrow(clean, rows.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
