"""I-Match fingerprints of documents, with DataFrame functions only.

Terms are kept if their inverse document frequency lies in a band: very common terms say nothing about a text,
and the rarest are often slips. The distinct terms that are left are sorted, and all that fall into the same
random subset of the lexicon are hashed together; these hashes make the fingerprint. An edit changes
only the hashes of subsets that hold a changed term, so the share of equal hashes tells how alike two texts are.

The subsets are the same for all texts. The lexicon is dealt to 2**PART_BITS parts, and each of these to subsets that hold a half
of its terms, a quarter, an eighth and so on. Every term lies in one subset, so any changed term changes the
fingerprint, while texts of any length have subsets with so few of their terms that some outlast an edit.

Document frequencies are kept for 2**LEXICON_BITS hashed terms, whatever the vocabulary, which makes the band
a constant of a few kilobytes. Terms that share a place count together; as a text has far fewer terms than there
are places, that seldom takes a term out of the band.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The lexicon has 2**PART_BITS parts.
PART_BITS = 4
LEXICON_BITS = 16
#: Natural logarithm of documents per document with the term: from one in 20 down to one in 500 million.
IDF_BAND = (3.0, 20.0)
#: Documents are dealt to this many ranges of ids at most.
RANGES = 1 << 16
RANGE_DOCUMENTS = 2000

#: The distinct terms of a text, and their hashes in order.
_TERMS = r"array_remove(array_distinct(split(lower({0}), '[^\\p{{L}}\\p{{M}}\\p{{N}}]+')), '')"
_HASHES = f"sort_array(transform({_TERMS}, w -> xxhash64(w) & 9223372036854775807))"
#: The subset of a term: its part of the lexicon (the highest bits of the hash) and the whole logarithm of the rest. Grows with the hash.
_SUBSET = f"shiftright(x, {63 - PART_BITS}) * 64 + cast(log2((x & {(1 << 63 - PART_BITS) - 1}) | 1) as int)"


def lexicon_band(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> list[int]:
    """Bits of the hashed terms whose inverse document frequency over all rows of `docs` lies in the band."""
    terms = docs.select(F.explode(F.expr(f"array_distinct(transform({_TERMS.format('text')}, w -> xxhash64(w) & {(1 << LEXICON_BITS) - 1}))")).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()  # 2**LEXICON_BITS rows at most
    rows = docs.count()
    words = [0] * (1 << LEXICON_BITS - 6)
    for r in counted:
        if band[0] <= math.log(rows / r.n) <= band[1]:
            words[r.term >> 6] |= 1 << (r.term & 63)
    return [w - (1 << 64) if w >> 63 else w for w in words]


def with_fingerprint(docs: DataFrame, text: str, name: str, band: list[int]) -> DataFrame:
    """`docs` with the fingerprint of a text column: the number and hash of each subset with terms of the text, joined by '-'.

    A text without terms in the band uses all its terms; one without any has a hash of the text itself.
    """
    words = ",".join(map(str, band))
    known = f"element_at(cast(split('{words}', ',') as array<bigint>), cast(shiftright(x & {(1 << LEXICON_BITS) - 1}, 6) as int) + 1)"  # folded to a constant
    steps = {
        "_all": _HASHES.format(text),
        "_band": f"filter(_all, x -> getbit({known}, cast(x & 63 as int)) = 1)",
        "_terms": "if(size(_band) > 0, _band, _all)",
        "_keys": f"transform(_terms, x -> {_SUBSET})",
        # Keys are in order, so the terms of a subset lie side by side, from where its key starts to where the next one does.
        "_starts": "if(size(_keys) > 0, filter(sequence(0, size(_keys) - 1), i -> i = 0 or _keys[i] != _keys[i - 1]), array())",
        name: f"""if(size(_all) > 0,
            array_join(transform(_starts, (start, j) -> lpad(hex(_keys[start]), 3, '0') || lpad(hex(xxhash64(
                slice(_terms, start + 1, coalesce(get(_starts, j + 1), size(_terms)) - start)) & 4294967295), 8, '0')), '-'),
            hex(xxhash64({text})))""",
    }
    for column, expression in steps.items():
        # A generated column is computed once for each row; a projected one may move into the lambdas that use it.
        docs = docs.select("*", F.explode(F.array(F.expr(expression))).alias(column))
    return docs.drop("_all", "_band", "_terms", "_keys", "_starts")


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes of two fingerprint columns, from 0 to 1."""
    return F.expr(f"size(array_intersect(split({a}, '-'), split({b}, '-'))) / cast(greatest(size(split({a}, '-')), size(split({b}, '-'))) as double)")


def with_next(docs: DataFrame, columns: list[str], ids: DataFrame | None = None) -> DataFrame:
    """`docs` with next_<column> of the row that follows by doc_id; the first row follows the last.

    `ids` names a plainer source of the same doc_id values, so that setting the ranges doesn't compute all of `docs`.

    Rows are dealt to ranges of ids, and the first of each range is also sent to the range before it. A null
    id comes first; rows with the same id are ordered by their text.
    """
    ids = (docs if ids is None else ids).select("doc_id")
    span = ids.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    ranges = min(RANGES, max(1, span.n // RANGE_DOCUMENTS))
    width = ((span.high or 0) - (span.low or 0) + 1) / ranges
    place = F.coalesce(F.floor((F.col("doc_id").cast("double") - float(span.low or 0)) / width), F.lit(-1))
    ranged = docs.withColumn("_range", place)
    firsts = ids.groupBy(place.alias("_range")).agg(F.min("doc_id").alias("_first"))  # RANGES + 1 rows at most
    order = Window.orderBy("_range")
    last = firsts.agg(F.max("_range")).first()[0]
    firsts = firsts.select("_first", F.coalesce(F.lag("_range").over(order), F.lit(last)).alias("_before"))
    guests = ranged.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    dealt = guests.withColumn("_place", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, before))))
    follows = Window.partitionBy("_place.range").orderBy("_place.guest", "doc_id", F.xxhash64("text"))
    dealt = dealt.select("*", *[F.lead(c).over(follows).alias(f"next_{c}") for c in columns])  # one select, one shuffle
    return dealt.where("not _place.guest").drop("_range", "_first", "_before", "_place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of a corpus folder, and how alike they stay when the last quarter is replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon_band(docs)
    pairs = with_next(with_fingerprint(docs, "text", "fingerprint", band), ["text", "fingerprint"], docs)
    pairs = pairs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.expr("left(text, cast(n_chars - n_chars div 4 as int)) || left(next_text, cast(n_chars div 4 as int))")
    )
    return with_fingerprint(pairs, "edited", "edited_fingerprint", band).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
