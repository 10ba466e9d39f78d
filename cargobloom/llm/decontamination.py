"""Find benchmark items, verbatim or edited, in training documents.

1. An alignment whose matches outnumber its edits by k leaves at least k - 1 word pairs of the item intact.
   So if all but k - 2 pairs are seeds, every copy that reaches the wanted score holds one. The k - 2 pairs
   left out are those most common in the corpus.
2. Documents that hold a seed are candidates for its item, at the place where the seed puts it.
3. A Smith-Waterman alignment of the item with the words around that place gives the score: matching words
   less edits, as a share of the item's words. A verbatim copy has 1.

The benchmark is the stated query set: it is taken in blocks of BLOCK_ITEMS items, and each block is sent to
all tasks and met with every document. Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.llm.wordhash import LETTERS, read_words, slices

SEED_WORDS = 2
MIN_WORDS = 3
MIN_SCORE = 0.5
BLOCK_ITEMS = 20_000

_TABLE_BITS = 22
_CELLS = 1 << 22


class _Lookup:
    """Sorted hashes behind a small table that turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` that are known, and which of the sorted hashes each is."""
        at = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        which = np.searchsorted(self.hashes, hashes[at]).clip(max=max(0, len(self.hashes) - 1))
        known = self.hashes[which] == hashes[at] if len(self.hashes) else np.zeros(len(at), bool)
        return at[known], which[known]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of word hashes with the row beside it; 0 pads and matches nothing.

    A match counts 1, a replaced, missing or added word -1.
    """
    best = np.zeros(len(items), np.int32)
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(steps)), np.int32)
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        fresh = np.maximum(row - 1, 0)
        np.maximum(fresh[:, 1:], row[:, :-1] + np.where((passages == word) & (word != 0), 1, -1), out=fresh[:, 1:])
        row = np.maximum.accumulate(fresh + steps, axis=1) - steps  # words added in the passage
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _padded(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    at = start[:, None] + np.arange(int((end - start).max(initial=0)))
    return np.where(at < end[:, None], words[at.clip(max=len(words) - 1)], np.uint64(0))


def _block_matches(docs: DataFrame, items: pa.Table, min_score: float) -> DataFrame:
    """Matches of one block of items (item_id, text)."""
    item_ids = items.column("item_id").to_numpy(zero_copy_only=False).astype(np.int64)
    words = read_words(items.column("text").combine_chunks(), LETTERS)
    grams, whole = words.grams(SEED_WORDS)
    every = docs.sparkSession.sparkContext.broadcast(_Lookup(grams[whole]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(every.value.hashes), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, inside = read_words(part.column("text"), LETTERS).grams(SEED_WORDS)
                total += np.bincount(every.value.find(found[inside])[1], minlength=len(total))
        yield pa.record_batch({"gram": np.flatnonzero(total), "n": total[total > 0]})

    counted = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(len(every.value.hashes), np.int64)
    uses[counted.column("gram").to_numpy()] = counted.column("n").to_numpy()

    least = np.ceil(min_score * words.counts() - 1e-9).astype(np.int64)  # matches less edits of a copy that counts
    seed_of = []
    for item in np.flatnonzero(words.counts() >= MIN_WORDS):
        at = np.arange(words.first[item], words.first[item + 1] - SEED_WORDS + 1)
        rarity = uses[np.searchsorted(every.value.hashes, grams[at])]
        spare = max(0, least[item] - 2)
        seed_of += [(item, p) for p in np.argsort(rarity, kind="stable")[: len(at) - spare]]
    seeds = np.array(seed_of, np.int64).reshape(-1, 2)
    seed_hash = grams[words.first[seeds[:, 0]] + seeds[:, 1]]
    order = np.argsort(seed_hash, kind="stable")
    seeds, lookup = seeds[order], _Lookup(seed_hash)
    begins = np.searchsorted(seed_hash[order], lookup.hashes)
    sent = docs.sparkSession.sparkContext.broadcast((lookup, seeds, np.append(begins, len(seeds)), words.hashes, words.first, least, item_ids))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, seeds, begins, item_words, item_first, least, item_ids = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                text = read_words(part.column("text"), LETTERS)
                found, inside = text.grams(SEED_WORDS)
                at, which = lookup.find(found)
                at, which = at[inside[at]], which[inside[at]]
                uses = begins[which + 1] - begins[which]  # one seed may stand in several items
                seed = np.repeat(begins[which] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                item, at = seeds[seed, 0], np.repeat(at, uses)
                length = item_first[item + 1] - item_first[item]
                slack = np.maximum(4, length // 4)
                row = np.repeat(np.arange(len(part)), text.counts())[at]
                begin = at - seeds[seed, 1]
                places = np.unique(np.stack([length, row, item, begin // slack * slack]), axis=1)
                scores = np.zeros(places.shape[1])
                length, row, item, begin = places
                slack = np.maximum(4, length // 4)
                added = length - least[item]  # a copy with more words added scores too low
                lower = np.maximum(text.first[row], begin - added)
                upper = np.minimum(text.first[row + 1], begin + slack + length + added)
                step = max(1, _CELLS // max(1, int((upper - lower).max(initial=1))))
                for i in range(0, len(row), step):
                    some = slice(i, i + step)
                    score = align(_padded(item_words, item_first[item[some]], item_first[item[some] + 1]), _padded(text.hashes, lower[some], upper[some]))
                    scores[some] = score / length[some]
                kept = np.flatnonzero(scores >= min_score)
                kept = kept[np.lexsort((-scores[kept], item[kept], row[kept]))]
                kept = kept[np.unique(np.stack([row[kept], item[kept]]), axis=1, return_index=True)[1]] if len(kept) else kept
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row[kept])),
                    "item_id": pa.array(item_ids[item[kept]]),
                    "score": pa.array(scores[kept]),
                    "near_word": pa.array(lower[kept] - text.first[row[kept]]),
                })

    return docs.mapInArrow(match, "doc_id long, item_id long, score double, near_word long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Items found in documents: doc_id, item_id, score and near_word, the word where the compared part begins.

    `docs` has doc_id and text, `benchmark` item_id and text; further columns are left out. One row for each
    document row and item at or over `min_score`. Null and empty texts match nothing, nor do items of fewer
    than MIN_WORDS words or without an id. Rows that repeat are each reported. No match is missed as long as
    `min_score` asks for two words or more of an item.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_block_matches(docs, items.where(block == i).toArrow(), min_score) for i in range(blocks)]
    return reduce(DataFrame.unionAll, found)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in the documents of a corpus folder."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
