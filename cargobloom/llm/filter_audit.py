"""How the quality filters of a corpus interact: what each removes alone, together, and in every order.

Each document gets a bit for every filter that it fails. Four filters look at the document alone. The fifth
finds texts that a document with a smaller id holds too, by an existential self-join. The ids of all failures
are put together, and only the counts of each combination of bits go on to the report over all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargobloom.llm.wordhash import slices
from cargobloom.session import materialize

#: A: few words. B: few distinct words. C: many capitals. D: a sign of markup or code. E: an earlier document's text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, SIGNS = 100, 80, 10, b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")


def failures(text: bytes, n_chars: int) -> int:
    """Bits of the filters A to D that a text fails; words are split at ASCII white space."""
    words = text.split()
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * n_chars) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


def _own_failures(texts: DataFrame) -> DataFrame:
    """doc_id, text_hash, part and the failed filters among A to D of each row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                text = rows.column("text")
                failed = [failures(t, n) for t, n in zip(text.cast(pa.binary()).to_pylist(), pc.utf8_length(text).to_pylist())]
                yield pa.RecordBatch.from_arrays([*rows.drop_columns(["text"]).columns, pa.array(failed, pa.int32())], names)

    names = ["doc_id", "text_hash", "part", "failed"]
    return texts.select(*names[:3], "text").mapInArrow(apply, "doc_id long, text_hash long, part string, failed int")


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of `texts` (doc_id, text_hash, text, ...) whose text also stands under a smaller doc_id.

    Only texts with a repeated hash are compared in full. What they are compared with is first reduced to one row
    for each text, so that a text with very many copies meets one row. Both sides of each join are written tables,
    of which adaptive execution can split a text's many rows. A row without an id neither is nor has a copy.
    """
    repeated = materialize(texts.groupBy("text_hash").count().where("count > 1").select("text_hash"), "repeated-hashes")
    shared = materialize(texts.join(repeated, "text_hash", "left_semi"), "shared-texts")
    first = materialize(shared.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id")), "first-copies")
    same = (shared["text_hash"] == first["text_hash"]) & (shared["text"] == first["text"]) & (first["first_id"] < shared["doc_id"])
    return shared.join(first, same, "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each part and combination of failed filters: part, failed, docs, good, toxic.

    `docs` has doc_id, text and lang, `labels` doc_id, quality and toxic; further columns are ignored. A null
    text is empty, a null lang the part "". Rows that repeat count each time; they are no copies of one another.
    A document counts as good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    keys = ["doc_id", "text_hash", "part"]
    copies = later_copies(texts).select(*keys, F.lit(_COPY).alias("failed"), F.lit(0).alias("rows"))
    failed = (
        _own_failures(texts).withColumn("rows", F.lit(1)).unionByName(copies)
        .groupBy(keys).agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    return failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("docs"),
        F.sum(F.expr("if(good = 1, rows, 0)")).alias("good"),
        F.sum(F.expr("if(toxic = 1, rows, 0)")).alias("toxic"),
    )


def order_report(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts of `failure_counts`."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.posexplode(F.split("filter_order", "")).alias("place", "letter"))

    def bits(letters) -> F.Column:
        return sum((F.contains(letters, F.lit(c)).cast("int") * (1 << i) for i, c in enumerate(FILTERS)), F.lit(0))

    earlier, own = F.expr("left(filter_order, place)"), F.col("letter")
    steps = steps.withColumns({"fails": F.col("failed").bitwiseAND(bits(own)) > 0, "gone": F.col("failed").bitwiseAND(bits(earlier)) > 0})
    total = lambda condition, column="docs": F.sum(F.expr(f"if({condition}, {column}, 0)"))
    return (
        steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step"), "letter")
        .agg(
            total("not fails and not gone").alias("kept"), total("fails and not gone").alias("removed"),
            total("fails and gone").alias("redundant"), total("fails and bit_count(failed) = 1").alias("unique_fails"),
            total("fails and not gone", "good").alias("good_lost"), total("fails and not gone", "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))  # one row for each order
        .drop("letter")
    )


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The report over a corpus folder: a row for each part, filter order and step."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    return order_report(failure_counts(read("documents"), read("labels")))
