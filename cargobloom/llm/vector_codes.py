"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned over all vectors by alternating assignment and averaging, in integers, so that every
run gives the same codes. The nearest entry is found by Orchard's search: each entry has a list of all others by
distance. From a current entry the search walks its list, jumps to the list of any entry that is nearer to the
vector, skips visited entries, and stops where the list passes twice the current distance: nothing beyond can be
nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cargobloom.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors that are searched for together, neighbours that one step looks at, and the entries tried first (every n-th).
ROWS, STEP, FIRST = 1024, 32, 16
#: Scaled components are limited to LARGEST, so that distances fit into 64 bits. Below EXACT, floats hold them exactly.
LARGEST, EXACT = 1 << 21, 1 << 16


def neighbour_lists(book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of a codebook, all entries by distance in runs of STEP, and the squared distance of each run's first."""
    apart = np.stack([((book - entry) ** 2).sum(1) for entry in book])
    near = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, near, 1)[:, ::STEP]
    return np.pad(near, ((0, 0), (0, -len(book) % STEP)), mode="edge").reshape(*apart.shape, STEP), apart


def nearest(parts: np.ndarray, book: np.ndarray, near: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of `parts`, the lower one of equals, and its squared distance.

    All rows search at once, each in the list of its own current entry. Distance and entry are one number,
    distance * entries + entry, so that equal distances compare by entry.
    """
    if max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) < EXACT:
        parts, book = parts.astype(np.float64), book.astype(np.float64)  # much faster products, still without rounding
    entries, rows = len(book), np.arange(len(parts))
    own, other, double = entries * (parts**2).sum(1), entries * (book**2).sum(1) + np.arange(entries), 2 * entries * book
    tried = np.arange(0, entries, FIRST)
    best = own + (other[tried] - parts @ double[tried].T).min(1)
    current = (best % entries).astype(np.int64)
    visited = np.zeros((len(parts), entries), bool)
    visited[:, tried] = True
    place, live = np.zeros(len(parts), np.int64), rows
    while len(live):
        run = near[current[live], place[live]]
        fresh = ~visited[live[:, np.newaxis], run].all(1)
        at, run = live[fresh], run[fresh]
        visited[at[:, np.newaxis], run] = True
        found = own[at] + (other.take(run) - np.matmul(double.take(run, 0), parts[at][:, :, np.newaxis])[:, :, 0]).min(1)
        place[live] += 1
        nearer = found < best[at]
        jump = at[nearer]
        best[jump], place[jump] = found[nearer], 0
        current[jump] = best[jump] % entries
        live = live[place[live] < near.shape[1]]
        live = live[entries * apart[current[live], place[live]] <= 4 * (best[live] - current[live])]
    return current, ((best - current) // entries).astype(np.int64)


def _cells(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled integer components, as parts x rows x components. Vectors shorter than `width` end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    cells = np.zeros((len(vectors), width), np.int64)
    cells[np.arange(width) < sizes[:, np.newaxis]] = np.clip(values, -LARGEST, LARGEST)
    return cells.reshape(len(vectors), PARTS, width // PARTS).transpose(1, 0, 2)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding is there and has only finite components."""
    return vectors.where("embedding is not null and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))")


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) of usable vectors (vec_id, embedding).

    They begin as the vectors with the smallest ids; rows without an id come last, and equal ids go by their
    vectors. With fewer vectors than ENTRIES there are fewer entries. The longest vector sets the width. Only sums for
    each entry come to the driver, at most PARTS * ENTRIES of them whatever the table holds.
    """
    width = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS) * PARTS
    seeds = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    books = _cells(seeds.column("embedding").combine_chunks(), width)
    shape = (*books.shape[:2], books.shape[2] + 1)  # a count after the sums of each entry
    for _ in range(rounds if books.size else 0):
        lists = [neighbour_lists(book) for book in books]
        sent = vectors.sparkSession.sparkContext.broadcast((books, lists))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (books, lists), total = sent.value, np.zeros(shape, np.int64)
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    cells = _cells(batch.column("embedding").slice(at, ROWS), width)
                    for part, (near, apart) in enumerate(lists):
                        entry, _ = nearest(cells[part], books[part], near, apart)
                        np.add.at(total[part, :, :-1], entry, cells[part])
                        total[part, :, -1] += np.bincount(entry, minlength=shape[1])
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot])], ["slot", "total"])

        found = vectors.select("embedding").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(shape, np.int64)
        total.ravel()[found.column("slot").to_numpy()] = found.column("total").to_numpy()
        used = total[:, :, -1] > 0
        books = books.copy()
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Usable `vectors` without their embedding, with code, two hex digits for each part, and error, the squared distance.

    Columns of these names that the table already has are replaced.
    """
    sent = vectors.sparkSession.sparkContext.broadcast((books, [neighbour_lists(book) for book in books] if books.size else []))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, lists = sent.value
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                cells = _cells(rows.column("embedding"), PARTS * books.shape[2])
                codes, errors = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for part, (near, apart) in enumerate(lists):
                    codes[:, part], error = nearest(cells[part], books[part], near, apart)
                    errors += error
                kept = rows.drop_columns(["embedding"])
                texts = [bytes(code).hex() for code in codes]
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string()), pa.array(errors)], [*kept.schema.names, "code", "error"])

    kept = vectors.drop("code", "error")
    fields = [f for f in kept.schema.fields if f.name != "embedding"]
    return kept.mapInArrow(apply, StructType([*fields, StructField("code", StringType()), StructField("error", LongType())]))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def corpus_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the embeddings of a corpus folder, with their errors alone and summed over each label."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding"))
    books = learn_codebooks(vectors)
    codes = materialize(encode(vectors, books), "vector-codes")
    labels = materialize(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
