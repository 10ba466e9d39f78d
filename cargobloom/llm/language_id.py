"""Language identification in two steps: the family first, then the language within it.

A text is described by the hashed runs of one to four bytes in its lower-cased letters. One linear support
vector machine per family picks the family. Within it, one machine for each pair of its languages votes, so
closely related languages are told apart by what differs between just the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cargobloom.llm.wordhash import slices

UNKNOWN = "und"
#: Languages by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "uralic": "et fi hu",
    "semitic": "ar he mt",
}
#: At most this many rows of each language are learned from, those with the smallest hash of their id.
TRAIN_ROWS = 1500
FEATURE_BITS = 12
_MULTIPLIER = np.uint32(0x9E3779B1)


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to four bytes of all texts, and the row of each. Digits and signs count as one space."""
    clean = pc.replace_substring_regex(pc.utf8_lower(column.fill_null("").cast(pa.large_string())), r"[^\pL\pM]+", " ")
    offsets = np.frombuffer(clean.buffers()[1], np.int64)[clean.offset : clean.offset + len(clean) + 1]
    data = np.frombuffer(clean.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    row = np.repeat(np.arange(len(clean), dtype=np.int32), np.diff(offsets))
    codes, rows, code = [], [], np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        code = (code[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        inside = row[n - 1 :] == row[: len(row) - n + 1]
        codes.append(((code[inside] + np.uint32(n)) * _MULTIPLIER) >> np.uint32(32 - FEATURE_BITS))
        rows.append(row[n - 1 :][inside])
    return np.concatenate(codes), np.concatenate(rows)


def separate(x: np.ndarray, positive: np.ndarray, rounds: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, classes weighted alike); the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = 0.5 / float((share * (x**2).sum(axis=1)).sum() + penalty)
    for i in range(rounds):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead + step * (2 * x.T @ (share * gap * y) - penalty * ahead)
        w, ahead = after, after + i / (i + 3) * (after - w)
    return w


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> dict:
    """A model from rows of doc_id, text and lang; rows without text or lang are left out.

    Fits in one task on at most `rows` texts of each language. Without any rows, every text is unknown.
    """
    known = labelled.select("doc_id", "lang").where("lang is not null and text is not null")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    chosen = None
    for language in languages:
        some = known.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = some if chosen is None else chosen.unionAll(some)
    if chosen is None:
        return {"languages": [], "families": [], "machines": [], "weights": np.zeros((1 << FEATURE_BITS, 0)), "bias": np.zeros(0)}
    families = sorted({family_of(x) for x in languages})
    machines = [(f, None) for f in families] + [p for p in combinations(languages, 2) if family_of(p[0]) == family_of(p[1])]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = [np.zeros((0, 1 << FEATURE_BITS), np.float32)], []
        for batch in batches:
            for part in slices(batch, "text"):
                code, row = letter_runs(part.column("text"))
                found = np.bincount(row.astype(np.int64) << FEATURE_BITS | code, minlength=len(part) << FEATURE_BITS).reshape(len(part), -1)
                counts.append((found / np.maximum(1, found.sum(axis=1, keepdims=True))).astype(np.float32))
                names += part.column("lang").to_pylist()
        x, names = np.concatenate(counts), np.array(names)
        scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
        x *= scale
        kin = np.array([family_of(n) for n in names])
        for i, (a, b) in enumerate(machines):
            some = (names == a) | (names == b) if b else np.ones(len(names), bool)
            w = separate(x[some], (names == a)[some] if b else kin == a)
            yield pa.record_batch({"machine": [i], "weights": [(w[:-1] * scale).tolist()], "bias": [float(w[-1])]})

    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])  # at most `rows` ids a language
    learned = texts.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(learn, "machine long, weights array<double>, bias double").collect()
    learned.sort(key=lambda r: r.machine)
    return {
        "languages": languages, "families": families, "machines": machines,
        "weights": np.array([r.weights for r in learned]).T, "bias": np.array([r.bias for r in learned]),
    }


def choose(model: dict, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each row of machine outputs."""
    sure = 1 / (1 + np.exp(-4 * margins.clip(-8, 8)))
    families = margins[:, : len(model["families"])].argmax(axis=1)
    picked, score = np.full(len(margins), UNKNOWN, object), np.zeros(len(margins))
    for f, family in enumerate(model["families"]):
        rows = np.flatnonzero(families == f)
        members = [x for x in model["languages"] if family_of(x) == family]
        votes = np.zeros((len(rows), len(members)))
        for i, (a, b) in enumerate(model["machines"]):
            if b and a in members:
                votes[:, members.index(a)] += sure[rows, i]
                votes[:, members.index(b)] += 1 - sure[rows, i]
        picked[rows] = np.array(members, object)[votes.argmax(axis=1)]
        score[rows] = sure[rows, f] * (votes.max(axis=1) / (len(members) - 1) if len(members) > 1 else 1)
    return picked, score


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """`docs` with lang_pred and score, from 0 to 1. A text that is null or has no letters is `und` with score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                code, row = letter_runs(part.column("text"))
                runs = np.maximum(1, np.bincount(row, minlength=len(part)))
                sums = [np.bincount(row, w[code], minlength=len(part)) / runs for w in model["weights"].T]
                language, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if sums:
                    language, score = choose(model, np.stack(sums, axis=1) + model["bias"])
                empty = ~pc.match_substring_regex(part.column("text").fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
                language[empty], score[empty] = UNKNOWN, 0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(language, pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.mapInArrow(apply, StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a corpus folder; a third of the ids is held back from training."""
    held_out = F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where("crc32(cast(doc_id as string)) % 3 != 1"))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
