"""Byte-level byte-pair encoding of whole texts, and decoding to the same bytes.

A split pattern cuts a text into pieces, and each piece is merged by the ranks of a vocabulary on its own. Texts of
over CHUNK characters are cut into chunks that overlap, so that several tasks share the work. A chunk may begin inside
a piece; its pieces then soon agree with those of the chunk before. The two are stitched where a piece ends in both,
and where none does, the pieces between are matched anew in the whole text.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.llm.wordhash import slices

#: How a text is split into pieces; the pattern belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, those that it shares with the next one, and how far the pattern reads beyond a piece.
CHUNK, OVERLAP, AHEAD = 1 << 16, 256, 2
#: Pieces whose ids a task remembers at most.
REMEMBERED = 1 << 19

_WORDLIKE = r"[\p{L}\p{N}]"


@dataclass
class Vocabulary:
    """Ranks of byte strings, and the letters and digits that are newer than the encoder's Unicode tables."""

    ranks: dict[bytes, int]
    newer: frozenset[str]


def load_vocabulary(file: str) -> Vocabulary:
    """Read a file of base64 byte strings with their ranks."""
    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, Path(file).read_bytes().splitlines())}
    letters = "".join(regex.findall(_WORDLIKE, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    known = tiktoken.Encoding("letters", pat_str=_WORDLIKE, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    return Vocabulary(ranks, frozenset(letters) - set(bytes(known.encode_ordinary(letters)).decode()))


class Encoder(dict):
    """Splits texts into pieces. As a mapping, it gives the ids of a piece as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.newer = vocabulary.newer
        self.other = dict.fromkeys(map(ord, self.newer), "§")  # newer characters count as signs
        self.pattern = regex.compile(PATTERN)
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = np.array(self.merge(piece), "<u4").tobytes()
        return ids

    def classes(self, text: str) -> str:
        """The text with each newer character as a sign, which is what the pattern has to see."""
        return text if text.isascii() or self.newer.isdisjoint(text) else text.translate(self.other)

    def pieces(self, text: str) -> list[str]:
        seen = self.classes(text)
        if seen is text:
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(seen)]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


def stitch(encoder: Encoder, chunks: list[dict], size: int) -> bytes:
    """Ids of a text from its chunks of `size` characters in order; each has its text, and the length and ids of its pieces."""
    text = "".join(c["text"][:size] for c in chunks[:-1]) + chunks[-1]["text"]
    seen, ids, at = encoder.classes(text), [], 0  # at: where the last piece so far ends
    for number, chunk in enumerate(chunks):
        ends = np.cumsum([number * size, *chunk["lengths"]])
        if number < len(chunks) - 1:  # what follows the chunk may change its last pieces
            ends = ends[: max(1, np.searchsorted(ends, number * size + len(chunk["text"]) - AHEAD, side="right"))]
        place = {end: k for k, end in enumerate(ends.tolist())}
        while at < ends[-1] and at not in place:
            end = encoder.pattern.match(seen, at).end()
            ids.append(encoder[text[at:end]])
            at = end
        if at < ends[-1]:
            first = 4 * np.cumsum([0, *chunk["n_ids"]])
            ids.append(chunk["ids"][first[place[at]] : first[len(ends) - 1]])
            at = int(ends[-1])
    return b"".join(ids)


def encode(docs: DataFrame, ranks_file: str, size: int = CHUNK) -> DataFrame:
    """doc_id and ids of each row of `docs` (doc_id, text): the ids as little-endian 32-bit integers.

    A null or empty text has no ids. Rows that repeat each give a row; further columns are left out. Texts of over
    `size` characters are cut into chunks.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(load_vocabulary(ranks_file))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > size

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = pa.array(map(encoder.encode, rows.column("text").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies, task = Counter(), TaskContext.get().partitionId()  # tell rows apart that are equal in doc_id and text
        for batch in batches:
            for row in batch.to_pylist():
                copy = task << 32 | copies[row["doc_id"], row["text_hash"]]
                copies[row["doc_id"], row["text_hash"]] += 1
                parts = [row["text"][at : at + size + OVERLAP] for at in range(0, len(row["text"]), size)]
                yield pa.RecordBatch.from_pylist([row | {"copy": copy, "chunk": number, "text": part} for number, part in enumerate(parts)], pieces_of)

    pieces_of = pa.schema({"doc_id": pa.int64(), "text_hash": pa.int64(), "copy": pa.int64(), "chunk": pa.int32(), "text": pa.string()})

    def chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ints = Encoder(sent.value), pa.list_(pa.int32())
        for batch in batches:
            for rows in slices(batch, "text"):
                pieces = [encoder.pieces(text) for text in rows.column("text").to_pylist()]
                ids = [[encoder[p] for p in some] for some in pieces]
                yield pa.RecordBatch.from_arrays([
                    *rows.columns, pa.array([list(map(len, some)) for some in pieces], ints),
                    pa.array([[len(i) // 4 for i in some] for some in ids], ints), pa.array(map(b"".join, ids), pa.binary()),
                ], [*rows.schema.names, "lengths", "n_ids", "ids"])

    def join(chunks: pa.Table) -> pa.Table:
        rows = chunks.sort_by("chunk")
        return pa.table({"doc_id": rows.column("doc_id")[:1], "ids": pa.array([stitch(Encoder(sent.value), rows.to_pylist(), size)], pa.binary())})

    key = "doc_id long, text_hash long, copy long"
    chunks = texts.where(long).select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(cut, f"{key}, chunk int, text string")
    spread = chunks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "text_hash", "copy", "chunk")
    encoded = spread.mapInArrow(chunk_ids, f"{key}, chunk int, text string, lengths array<int>, n_ids array<int>, ids binary")
    stitched = encoded.groupBy("doc_id", "text_hash", "copy").applyInArrow(join, "doc_id long, ids binary")
    return texts.where(~long).mapInArrow(whole, "doc_id long, ids binary").unionAll(stitched)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """`encoded` (doc_id, ids) with decoded, the bytes that the ids stand for; they need not be whole characters."""
    ranks = load_vocabulary(ranks_file).ranks
    sent = encoded.sparkSession.sparkContext.broadcast({rank: word for word, rank in ranks.items()})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = sent.value.__getitem__
        for batch in batches:
            texts = (b"".join(map(word, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, ids binary, decoded binary")


def document_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's ids in a corpus folder, and the digest of what they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), file), file)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
