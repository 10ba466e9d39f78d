"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning rate, and L1 regularisation keeps
all but the telling weights at exactly zero. What is left is small enough to send to every task, which then
scores whole texts. A feature counts once per text, so a long text isn't scored higher for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cargobloom.llm.wordhash import LETTERS, mix, read_words, slices

#: Weights are held for this many hashed features.
FEATURE_BITS = 20
#: At most this many labelled rows are learned from, those with the smallest hash of their id.
TRAIN_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 4.0, 0.0
#: Inflected forms of a word share its first bytes.
STEM_BYTES = 5


def features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and their rows: words, stems, word pairs, and pairs with one word between.

    With `wanted`, only features for which it is true.
    """
    words = read_words(column, LETTERS)
    row = np.repeat(np.arange(len(column)), words.counts())
    h = words.hashes
    near, far = row[1:] == row[:-1], row[2:] == row[:-2]
    grams = [h, mix(words.stems(STEM_BYTES) ^ np.uint64(7)), mix(h[:-1] * np.uint64(3) + h[1:])[near], mix(h[:-2] * np.uint64(5) + h[2:])[far]]
    index = np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)
    row = np.concatenate([row, row, row[1:][near], row[2:][far]])
    if wanted is not None:
        hit = wanted[index]
        index, row = index[hit], row[hit]
    both = np.unique(row.astype(np.uint64) << np.uint64(FEATURE_BITS) | index)
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), (both >> np.uint64(FEATURE_BITS)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after EPOCHS passes over (feature indexes, label); the last weight is the bias, which isn't regularised."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    bias = size - 1

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == bias, 0, L1)
        return np.where(np.abs(z[at]) <= pull, 0, (np.sign(z[at]) * pull - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at, label = np.append(examples[i][0], bias), examples[i][1]
            w = weights(at)
            slope = 1 / (1 + np.exp(-w.sum().clip(-35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(np.arange(size))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights from rows of doc_id, text and label (0 or 1). Rows without a label or text are left out.

    Fits on at most TRAIN_ROWS rows, in one task. Without any rows all weights are zero.
    """
    labelled = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).where("text is not null and label is not null")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in slices(batch, "text"):
                index, row = features(part.column("text"))
                each = np.split(index.astype(np.int32), np.searchsorted(row, np.arange(1, len(part))))
                examples += zip(each, part.column("label").to_pylist())
        w = fit(examples)
        yield pa.record_batch({"feature": np.flatnonzero(w), "weight": w[w != 0]})

    learned = labelled.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(learn, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[learned.column("feature").to_numpy()] = learned.column("weight").to_numpy()
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """The texts of at most `rows` labelled ids: doc_id, text, label. `labels` has doc_id and label."""
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` pairs of numbers


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` with a column toxicity, from 0 to 1. A null or empty text gets the score of no features at all."""
    sent = docs.sparkSession.sparkContext.broadcast((weights, weights != 0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                index, row = features(part.column("text"), wanted)
                total = weights[-1] + np.bincount(row, weights[index], minlength=len(part))
                toxicity = pa.array(1 / (1 + np.exp(-total.clip(-35, 35))))
                yield pa.RecordBatch.from_arrays([*part.columns, toxicity], [*part.schema.names, "toxicity"])

    kept = docs.drop("toxicity")
    return kept.mapInArrow(apply, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def toxicity_weights(spark: SparkSession, folder: str) -> np.ndarray:
    """Weights learned from the labels of a corpus folder, leaving out the fifth of the ids held back for evaluation."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("crc32(cast(doc_id as string)) % 5 != 0")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return train(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder, and whether its label was held back from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, toxicity_weights(spark, folder)).select(
        "doc_id",
        F.expr("coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)").alias("held_out"),
        F.col("toxicity").alias("score"),
        F.expr("cast(toxicity >= 0.5 as int)").alias("predicted"),
    )
