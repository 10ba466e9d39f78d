"""Token ids of a corpus in grammar-compressed shards that can be decoded from any document on.

Texts are tokenized in ascending order of doc_id, and an end id follows each document. A shard holds the ids
of consecutive documents. Re-Pair compresses it: the most frequent pairs of neighbouring symbols are replaced
by new symbols, again and again, and the shard stores the two sides of each rule with the number of ids that
its symbol stands for. Adding up those lengths finds a document's symbols without expanding what precedes.

Pairs lie within a document, so every document begins with a symbol of its own.

The tokenizer splits texts at white space, between letters, digits and punctuation, and handles what lies
between on its own. So each distinct span of a shard is tokenized once, and not again for the shards that follow.

The shards are rows of a Parquet table, so Spark commits, replicates and reads them like any other data.
"""

from __future__ import annotations

import os
import re
import uuid
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargobloom.llm.pieces import gather
from cargobloom.llm.wordhash import WHITE_SPACE, slices
from cargobloom.session import checkpoint_root

END_ID = 1
#: A shard is closed at about this many text bytes.
SHARD_BYTES = 8 << 20
#: Re-Pair passes over a shard, the pairs that one pass replaces at most, and how often a pair must occur.
PASSES, PAIRS, PAIR_USES = 6, 1024, 8
#: Spans whose ids are remembered from shard to shard, about; they take some 40 bytes each.
KEPT_SPANS = 1 << 19

_CELL_BITS = 20
_SPACE, _LETTER, _DIGIT, _MARK, _JOINED = range(5)

SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, doc_symbols array<int>, rules array<int>, lengths array<int>, symbols binary"


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def vocabulary_size(tokenizer_file: str) -> int:
    """Number of ids of a tokenizer; the symbols of a shard's rules are numbered from there."""
    return _tokenizer(Path(tokenizer_file).read_text(encoding="utf-8")).get_vocab_size()


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and whether a span ends between two kinds.

    Apostrophes and bars may belong to a contraction or a special token, and other than ASCII bytes may
    combine with their neighbours, so no span ends beside them unless at white space.
    """
    kinds = np.full(256, _JOINED, np.uint8)
    for code in range(33, 127):
        c = chr(code)
        if c not in "'|":
            kinds[code] = _LETTER if c.isalpha() else _DIGIT if c.isdigit() else _MARK
    kinds[list(WHITE_SPACE)] = _SPACE
    ends = np.zeros((5, 5), bool)
    ends[_SPACE, 1:] = True
    ends[_LETTER:_JOINED, _LETTER:_JOINED] = ~np.eye(3, dtype=bool)
    ends[_DIGIT, _DIGIT] = True
    return kinds, ends


_KINDS, _ENDS = _byte_kinds()


def spans(texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The spans of all texts, without white space, and where each text's spans begin (texts + 1). No text may be null."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kinds = _KINDS[data]
    inside = kinds != _SPACE
    begins = inside.copy()
    begins[1:] &= _ENDS.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    start = np.flatnonzero(begins)
    places = np.append(np.cumsum(inside)[start] - 1, np.count_nonzero(inside)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(data[inside]))
    return found.dictionary_encode(), np.searchsorted(start, offsets)


def _byte_alphabet() -> str:
    """The character that byte-level models have for each byte: itself if it is visible, else one of those from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


_BYTES = _byte_alphabet()
#: Words of letters that have one lower-case form each and are no parts of composed ones.
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")


def span_ids(tokenizer, found: list[str]) -> list[list[int]]:
    """Ids of each span. Plain ASCII and Latin words only need lower case before the model's merges; others take all steps."""
    merge = tokenizer.model.tokenize
    lower = [
        s.lower() if s.isascii() and s.isprintable() and "'" not in s and "|" not in s
        else charmap_decode(s.lower().encode(), "strict", _BYTES)[0] if _LATIN.fullmatch(s) else None
        for s in found
    ]
    others = iter(tokenizer.encode_batch_fast([s for s, w in zip(found, lower) if w is None], add_special_tokens=False))
    return [next(others).ids if w is None else [t.id for t in merge(w)] for w in lower]


class SpanIds:
    """Ids of spans, remembered for the next shards. Beyond KEPT_SPANS, only those of the last shard stay."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.spans, self.ids, self.first = pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, spans: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where those of each of these distinct spans begin and end in it."""
        at = pc.index_in(spans, value_set=self.spans)
        new = spans.filter(at.is_null())
        encoded = span_ids(self.tokenizer, new.to_pylist())
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.spans) + np.arange(len(new))
        ends = self.first[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.spans, self.first = pa.concat_arrays([self.spans, new]), np.concatenate([self.first, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32)])
        ids, begin, end = self.ids, self.first[at], self.first[at + 1]
        if len(self.spans) > KEPT_SPANS:
            self.spans, self.ids, self.first = spans, gather(ids, begin, end), np.concatenate([[0], np.cumsum(end - begin)])
        return ids, begin, end


@lru_cache(maxsize=1)
def _span_ids(definition: str) -> SpanIds:
    return SpanIds(_tokenizer(definition))


def repair(ids: np.ndarray, last: np.ndarray, fresh: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after Re-Pair, which of them end a document, and the rules; rule r makes the symbol fresh + r.

    `last` marks the ids that end a document. Each pass replaces the most frequent pairs, chosen so that no
    symbol is the left side of one and the right side of another: their replacements can't overlap.
    """
    ids, rules = ids.astype(np.int32), []
    for _ in range(PASSES):
        left, right = ids[:-1].view(np.uint32), ids[1:].view(np.uint32)
        # All uses of a pair fall into one cell, so pairs in cells with few uses needn't be told apart.
        cells = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - _CELL_BITS)
        uses = np.bincount(cells, minlength=1 << _CELL_BITS)
        enough = max(PAIR_USES, int(np.partition(uses, -2 * PAIRS)[-2 * PAIRS]))
        full = np.flatnonzero(uses >= enough)
        number = np.full(1 << _CELL_BITS, -1, np.int32)
        number[full] = np.arange(len(full))
        which = number[cells]
        at = np.flatnonzero((which >= 0) & ~last[:-1])
        which, pairs = which[at], left[at].astype(np.uint64) << np.uint64(32) | right[at]
        # Most cells hold one frequent pair, so only what differs from one pair of its cell has to be sorted.
        kinds = np.zeros(len(full), np.uint64)
        kinds[which] = pairs
        rare = np.flatnonzero(kinds[which] != pairs)
        more, place = np.unique(pairs[rare], return_inverse=True)
        which[rare] = len(full) + place
        kinds = np.concatenate([kinds, more])
        counts = np.bincount(which, minlength=len(kinds))
        lefts, rights, chosen = set(), set(), []
        for k in np.argsort(-counts, kind="stable"):
            left, right = int(kinds[k]) >> 32, int(kinds[k]) & 0xFFFFFFFF
            if counts[k] < PAIR_USES or len(chosen) == PAIRS:
                break
            if left != right and left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                chosen.append(k)
        if not chosen:
            break
        symbol = np.full(len(kinds), -1, np.int32)
        symbol[chosen] = fresh + len(rules) + np.arange(len(chosen))
        rules += [(int(kinds[k]) >> 32, int(kinds[k]) & 0xFFFFFFFF) for k in chosen]
        new = symbol[which]
        hit = at[new >= 0]
        ids[hit] = new[new >= 0]
        keep = np.ones(len(ids), bool)
        keep[hit + 1] = False
        last = last.copy()
        last[hit] = last[hit + 1]
        ids, last = ids[keep], last[keep]
    return ids, last, np.array(rules, np.int32).reshape(-1, 2)


def expand(symbols: np.ndarray, rules: np.ndarray, fresh: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while (large := symbols >= fresh).any():
        size = 1 + large
        at = np.cumsum(size) - size
        out = np.empty(size.sum(), np.int32)
        out[at] = np.where(large, rules[np.where(large, symbols - fresh, 0), 0] if len(rules) else 0, symbols)
        out[at[large] + 1] = rules[symbols[large] - fresh, 1]
        symbols = out
    return symbols


def _shard(definition: str, parts: list[pa.RecordBatch]) -> dict:
    """One row of SHARDS, from rows of doc_id and text."""
    tokenizer = _tokenizer(definition)
    texts = pa.concat_arrays([p.column("text").cast(pa.large_string()).fill_null("") for p in parts])
    found, begin = spans(texts)
    known, first, end = _span_ids(definition).find(found.dictionary)
    span = found.indices.to_numpy()
    first, end = first[span], end[span]
    ends = np.concatenate([[0], np.cumsum(end - first)])[begin[1:]] + np.arange(len(texts))  # places of the end ids
    ids = np.full(ends[-1] + 1, END_ID, np.int32)
    last = np.zeros(len(ids), bool)
    last[ends] = True
    ids[~last] = gather(known, first, end)
    fresh = tokenizer.get_vocab_size()
    symbols, last, rules = repair(ids, last, fresh)
    lengths = np.ones(fresh + len(rules), np.int32)
    for r, (a, b) in enumerate(rules):
        lengths[fresh + r] = lengths[a] + lengths[b]
    return {
        "n_tokens": len(ids), "doc_ids": pa.concat_arrays([p.column("doc_id") for p in parts]).to_pylist(),
        "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1).tolist(),
        "rules": rules.ravel().tolist(), "lengths": lengths[fresh:].tolist(), "symbols": symbols.astype("<i4").tobytes(),
    }


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the shards of `docs` (doc_id, text) to a new folder.

    A null or empty text is just the end id. A null doc_id comes first; rows with the same id are ordered by
    their texts. Further columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, parts = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            for rows in slices(batch, "text"):
                parts.append(rows)
                held += rows.nbytes
                if held >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([{"part": part, "shard": shard, **_shard(sent.value, parts)}], schema)
                    shard, held, parts = shard + 1, 0, []
        if parts:
            yield pa.RecordBatch.from_pylist([{"part": part, "shard": shard, **_shard(sent.value, parts)}], schema)

    whole, ints = pa.int64(), pa.list_(pa.int32())
    schema = pa.schema({"part": pa.int32(), "shard": pa.int32(), "n_tokens": whole, "doc_ids": pa.list_(whole), "doc_symbols": ints, "rules": ints, "lengths": ints, "symbols": pa.binary()})
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, vocabulary: int) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids, little-endian 32-bit."""
    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # one row for each write task
    inside = shards.select("part", "shard", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).alias("inside"))
    starts = inside.join(before, "part").select("part", "shard", (F.col("before") + F.col("inside")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                value = lambda c: batch.column(c)[i]
                rules = value("rules").values.to_numpy().reshape(-1, 2)
                symbols = np.frombuffer(value("symbols").as_py(), "<i4")
                lengths = np.concatenate([np.ones(vocabulary, np.int32), value("lengths").values.to_numpy()])
                ends = np.cumsum(value("doc_symbols").values.to_numpy(), dtype=np.int64)
                tokens = np.concatenate([[0], np.cumsum(lengths[symbols], dtype=np.int64)])[np.concatenate([[0], ends])]
                doc_ids = value("doc_ids").values
                meaning = expand(np.arange(len(lengths), dtype=np.int32), rules, vocabulary).astype("<i4")  # ids of each symbol
                after = np.cumsum(lengths, dtype=np.int64)
                for at in range(0, len(ends), 1000):
                    some = slice(at, min(at + 1000, len(ends)))
                    begin = ends[at - 1] if at else 0
                    some_symbols = symbols[begin : ends[some][-1]]
                    ids = gather(meaning, after[some_symbols] - lengths[some_symbols], after[some_symbols])
                    edge = 4 * (tokens[some.start : some.stop + 1] - tokens[at])
                    yield pa.RecordBatch.from_arrays([
                        doc_ids[some], pa.array(value("start").as_py() + tokens[some]), pa.array(np.diff(edge) // 4),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edge) - 1, [None, pa.py_buffer(edge), pa.py_buffer(ids)]).cast(pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(starts, ["part", "shard"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of a corpus folder below the shared folder, and give each document's place and checksum in them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{checkpoint_root(spark)}/cargobloom/tokens/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), file, path)
    return read_token_files(spark, path, vocabulary_size(file)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
