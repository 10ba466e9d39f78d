"""Remove passages that occurred earlier in the corpus.

A passage repeats when a run of `min_words` words of one document also starts earlier: in a document
with a smaller id, or further up in the same one. Every word under such a run is removed, so the first
copy of each passage stays. Runs are judged on the input, not on what is left.

Seed and extend:

1. Each document is winnowed: of the SEED_WORDS-grams in each run of `min_words` words the one with the
   smallest hash is its anchor. Equal runs have equal anchors at the same place, so a run whose anchor
   occurs once in the corpus can't repeat.
2. A repeated anchor is extended both ways to the stretch of all runs that chose it. Every stretch that
   equals an earlier one repeats in full.
3. Stretches that share an anchor but differ further out may still have runs in common. The first copy of
   each is compared run by run.
4. What repeats is merged to maximal spans per document, and their words are cut.

Only hashes and positions are shuffled up to the last step, which joins the spans to the texts. Copies of
one passage meet in pre-aggregated minima and in a join that adaptive execution can split, so a passage
that a third of all documents share needs no task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cargobloom.llm.bitfilter import broadcast_filter, may_hold
from cargobloom.llm.wordhash import PLAIN, Words, mix, read_words, slices
from cargobloom.session import materialize

MIN_WORDS = 20
SEED_WORDS = 8

_START_BITS = np.int64(32)


def _stretches(words: Words, min_words: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first run, number of runs and row of each stretch of runs with one anchor."""
    seeds, _ = words.grams(seed_words)
    width = min_words - seed_words + 1
    if len(seeds) < width:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    runs = len(seeds) - width + 1
    chosen = np.arange(runs) + np.lib.stride_tricks.sliding_window_view(seeds, width).argmin(axis=1)
    row = np.repeat(np.arange(len(words.first) - 1), words.counts())[:runs]
    whole = np.arange(runs) + min_words <= words.first[row + 1]
    change = np.ones(runs, bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, runs))
    kept = whole[first]
    first, count = first[kept], count[kept]
    return seeds[chosen[first]], first, count, row[first]


def _place(batch: pa.RecordBatch, words: Words, at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document key of each word position, and text key and position within the text in one number."""
    doc = batch.column("doc_key").to_numpy(zero_copy_only=False)[row]
    text = batch.column("text_key").to_numpy(zero_copy_only=False)[row].astype(np.int64)
    return doc, (text << _START_BITS) + (at - words.first[row])


def _place_hash(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(mix(doc.view(np.uint64)) ^ place.view(np.uint64))


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def repeated_spans(keyed: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Runs that occurred earlier: doc_key, text_key, start (first word) and runs (how many in a row).

    `keyed` has doc_key, text_key and text.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                anchor = _stretches(read_words(part.column("text"), PLAIN), min_words, seed_words)[0]
                once, n = np.unique(anchor, return_counts=True)
                yield pa.record_batch({"anchor": _signed(once), "n": np.minimum(n, 2).astype(np.int32)})

    counted = keyed.select("text").mapInArrow(anchors, "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = materialize(counted.where("n > 1").select("anchor"), "anchors")
    seen = broadcast_filter(repeated, "anchor", repeated.count())

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part.column("text"), PLAIN)
                anchor, first, count, row = _stretches(words, min_words, seed_words)
                hit = may_hold(seen.value, anchor)
                anchor, first, count, row = anchor[hit], first[hit], count[hit], row[hit]
                doc, place = _place(part, words, first, row)
                content = words.spans(first, first + count + min_words - 1)
                yield pa.record_batch({"content": _signed(content), "anchor": _signed(anchor), "doc_key": doc, "place": place, "runs": count.astype(np.int32)})

    found = materialize(keyed.mapInArrow(stretches, "content long, anchor long, doc_key long, place long, runs int"), "stretches")
    firsts = materialize(
        found.groupBy("content", "anchor").agg(F.min(F.struct("doc_key", "place")).alias("first"), F.count(F.lit(1)).alias("copies")),
        "first-stretches",
    )
    copies = _later(found, firsts, ["content", "anchor"]).select("doc_key", "place", "runs")

    forks = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")

    def place_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_key", "place"))
            yield pa.record_batch({"hash": _signed(_place_hash(doc, place))})

    compared = materialize(firsts.join(forks, "anchor").select("first.*").mapInArrow(place_hashes, "hash long"), "forks")
    forked = broadcast_filter(compared, "hash", compared.count())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part.column("text"), PLAIN)
                _, first, count, row = _stretches(words, min_words, seed_words)
                hit = may_hold(forked.value, _place_hash(*_place(part, words, first, row)))
                first, count, row = first[hit], count[hit], row[hit]
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                doc, place = _place(part, words, at, np.repeat(row, count))
                yield pa.record_batch({"content": _signed(words.spans(at, at + min_words)), "doc_key": doc, "place": place})

    single = materialize(keyed.mapInArrow(runs, "content long, doc_key long, place long"), "runs")
    firsts = single.groupBy("content").agg(F.min(F.struct("doc_key", "place")).alias("first"), F.count(F.lit(1)).alias("copies"))
    spans = copies.unionAll(_later(single, firsts, ["content"]).select("doc_key", "place", F.lit(1).alias("runs")))
    return spans.select(
        "doc_key", F.shiftright("place", 32).cast("int").alias("text_key"), F.expr("cast(place & 4294967295 as int)").alias("start"), "runs"
    )


def _later(found: DataFrame, firsts: DataFrame, key: list[str]) -> DataFrame:
    """Rows of `found` whose content also occurs at a smaller place."""
    return found.join(firsts.where("copies > 1").select(*key, "first"), key).where(F.struct("doc_key", "place") > F.col("first"))


def _cut(min_words: int, keep_layout: bool):
    """Arrow function that cuts the words under the spans of each text and joins the rest by one space."""
    own = ("text", "spans", "doc_key", "text_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part.column("text"), PLAIN)
                spans = part.column("spans")
                row = np.repeat(np.arange(len(part)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                packed = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                start = words.first[row] + (packed >> 32)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + (packed & 0xFFFFFFFF) + min_words - 1, -1)
                keep = np.cumsum(edge[:-1]) == 0
                kept_before = np.concatenate([[0], np.cumsum(keep)])
                kept = kept_before[words.first[1:]] - kept_before[words.first[:-1]]
                removed, text = pa.array(words.counts() - kept), words.joined(keep)
                if keep_layout:
                    text = pc.if_else(pc.equal(removed, 0), part.column("text"), text)
                others = [c for c in part.schema.names if c not in own]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(words.counts()), removed, text], [*others, "n_words", "n_removed", "kept"]
                )

    return cut


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS, keep_layout: bool = False) -> DataFrame:
    """`docs` (doc_id, text, ...) with n_words, n_removed and kept, the kept words joined by one space, in place of text.

    With `keep_layout`, a text that loses nothing stays as it is. Words are what ASCII white space separates.
    A null or empty text has none. A null doc_id comes before all others. Rows that repeat both id and text are
    one document and lose the same words; other texts under the same id are ordered by a hash of the text.
    """
    keyed = docs.drop("n_words", "n_removed", "kept", "spans").withColumns({
        "doc_key": F.coalesce("doc_id", F.lit(-(2**63))), "text_key": F.hash("text"), "text": F.coalesce("text", F.lit(""))
    })
    spans = (
        repeated_spans(keyed.select("doc_key", "text_key", "text"), min_words, seed_words)
        .groupBy("doc_key", "text_key")
        .agg(F.collect_set(F.expr("shiftleft(cast(start as bigint), 32) + runs")).alias("spans"))
    )
    others = keyed.drop("text", "doc_key", "text_key").schema.fields
    schema = StructType([*others, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
    return keyed.join(spans, ["doc_key", "text_key"], "left").mapInArrow(_cut(min_words, keep_layout), schema)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts before and after, and a digest of what stays, for every document of a corpus folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
