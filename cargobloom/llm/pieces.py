"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

Pieces write a space as a marker. A space is put before the text, and the segmentation with the highest sum
of log scores is taken. What no piece covers becomes single bytes. Decoding puts the text back together
exactly, as a marker character that the text itself holds is encoded as bytes, too.

No piece that is used crosses from a word into the space after it (those of several markers are not), so a text's best segmentation is that of its
words side by side. Distinct words are segmented together, one byte position at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cargobloom.llm.wordhash import slices

MARKER = "▁".encode()
#: What a byte piece costs next to the least likely ordinary piece.
BYTE_PENALTY = 10.0


@dataclass
class Pieces:
    """Trie and scores. `base`, `check` and `value` are the double array; `text` and `ends` spell the pieces."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    score: np.ndarray
    byte_id: np.ndarray
    byte_score: float
    text: np.ndarray
    ends: np.ndarray
    longest: int


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie of the words: the child of node n by byte b is base[n] + b, if check there is n; value is the word's number or -1."""
    children: list[dict[int, int]] = [{}]
    number = [-1]
    for word, n in words.items():
        node = 0
        for b in word:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                number.append(-1)
            node = children[node][b]
        number[node] = n
    size = 4 * len(children) + 512
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    value[0] = number[0]
    free, queue = 1, [(0, 0)]
    for node, at in queue:
        keys = list(children[node])
        if not keys:
            continue
        while used[free]:
            free += 1
        low = min(keys)
        start = first = max(free - low, 0)
        while any(used[start + b] for b in keys):
            start += 1
        free += (start - first) // 64  # leave crowded stretches behind
        base[at] = start
        for b in keys:
            used[start + b] = 1
            check[start + b], value[start + b] = at, number[children[node][b]]
            queue.append((children[node][b], start + b))
    return base, check, value


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a SentencePiece model file. The scores of a BPE model are ranks; they are read by Zipf's law, as -log(rank)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    spelled, words, byte_id = [], {}, np.full(256, model.unk_id(), np.int32)
    score = np.array([model.get_score(i) for i in range(n)])
    for i in range(n):
        piece = model.id_to_piece(i)
        spelled.append(piece.encode())
        if model.is_byte(i):
            byte_id[int(piece[3:5], 16)] = i
            spelled[-1] = bytes([int(piece[3:5], 16)])
        elif model.is_control(i) or model.is_unknown(i):
            spelled[-1] = b""
        else:
            words[spelled[-1]] = i
    if min(score) < -1000:
        score = -np.log(2 - np.minimum(score, 0))
    spelled = [w.replace(MARKER, b" ") for w in spelled]
    words = {spelled[i]: i for i in words.values() if b" " not in spelled[i][1:]}
    lowest = min(score[i] for i in words.values())
    return Pieces(*double_array(words), score, byte_id, lowest - BYTE_PENALTY, np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]), max(map(len, words)))


def segment(pieces: Pieces, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, and where each word's ids begin (words + 1). Words of like length share a grid."""
    scale = np.array([len(w).bit_length() for w in words], np.int64)
    ids, counts, order = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), []
    for s in np.unique(scale):
        some = np.flatnonzero(scale == s)
        found, begin = _segment_alike(pieces, [words[i] for i in some])
        ids.append(found)
        counts[some] = np.diff(begin)
        order.append(some)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    begin = np.zeros(len(words), np.int64)
    begin[order] = np.cumsum(counts[order]) - counts[order]
    return gather(np.concatenate(ids), begin, begin + counts), np.concatenate([[0], np.cumsum(counts)])


def _segment_alike(pieces: Pieces, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    width = int(size.max(initial=0))
    grid = np.zeros((width + 1, len(words)), np.uint8)
    data = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
    which = np.repeat(np.arange(len(words)), size)
    grid[np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size), which] = data
    best = np.full((width + 1, len(words)), -np.inf)
    best[0], came, piece = 0, np.zeros((width + 1, len(words)), np.int32), np.zeros((width + 1, len(words)), np.int32)
    for i in range(width):
        live = np.arange(np.searchsorted(-size, -i, side="left"))  # words longer than i come first
        byte = best[i, live] + pieces.byte_score
        better = byte > best[i + 1, live]
        at = live[better]
        best[i + 1, at], came[i + 1, at], piece[i + 1, at] = byte[better], i, pieces.byte_id[grid[i, at]]
        node = np.zeros(len(live), np.int32)
        for j in range(i, min(width, i + pieces.longest)):
            follow = pieces.base[node] + grid[j, live]
            known = (pieces.check[follow] == node) & (size[live] > j)
            live, node = live[known], follow[known]
            if not len(live):
                break
            ended = pieces.value[node] >= 0
            at, n = live[ended], pieces.value[node[ended]]
            total = best[i, at] + pieces.score[n]
            better = total > best[j + 1, at]
            at = at[better]
            best[j + 1, at], came[j + 1, at], piece[j + 1, at] = total[better], i, n[better]
    ids, owner, end, live = [], [], size.copy(), np.flatnonzero(size > 0)
    while len(live):
        ids.append(piece[end[live], live])
        owner.append(live)
        end[live] = came[end[live], live]
        live = live[end[live] > 0]
    ids, owner = (np.concatenate(x[::-1]) if x else np.zeros(0, np.int64) for x in (ids, owner))
    owner = order[owner]
    return ids[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


def gather(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """values[b:e] of all pairs, one after the other."""
    size = end - begin
    return values[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]


def encode_texts(pieces: Pieces, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text's ids begin (texts + 1)."""
    number: dict[bytes, int] = {}
    words, counts = [], []
    for text in texts:
        found = text.encode("utf-8", "surrogatepass").split(b" ") if text else []
        counts.append(len(found))
        words += [number.setdefault(w, len(number)) for w in found]
    ids, begin = segment(pieces, [b" " + w for w in number])
    words = np.array(words, np.int64)
    first = np.concatenate([[0], np.cumsum(begin[words + 1] - begin[words])])
    return gather(ids, begin[words], begin[words + 1]), first[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]


def decode_ids(pieces: Pieces, ids: np.ndarray, first: np.ndarray) -> list[str]:
    """The texts whose ids begin at `first`. Bytes that aren't UTF-8 become replacement characters."""
    spelled = gather(pieces.text, pieces.ends[ids], pieces.ends[ids + 1]).tobytes()
    at = np.concatenate([[0], np.cumsum(pieces.ends[ids + 1] - pieces.ends[ids])])[first]
    return [spelled[a + 1 : b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`docs` with piece_ids, the pieces of each text. A null or empty text has none."""
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encode_texts(sent.value, part.column("text").fill_null("").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "piece_ids"])

    kept = docs.drop("piece_ids")
    return kept.mapInArrow(apply, StructType([*kept.schema.fields, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with decoded, the text of its piece_ids; empty where they are null or empty."""
    sent = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lists = part.column("piece_ids")
                first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                texts = decode_ids(sent.value, lists.flatten().to_numpy(zero_copy_only=False), first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(apply, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def piece_table(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces and piece_ids of each text, with a digest of what they decode to."""
    decoded = decode(encode(docs.select("doc_id", "text"), model_file).drop("text"), model_file)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def model_path(tokenizer_dir: str | None = None) -> str:
    """The piece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document of a corpus folder."""
    return piece_table(spark.read.parquet(f"{folder}/documents.parquet"), model_path())
