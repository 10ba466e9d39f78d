import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import xxhash

from cargobloom.llm import decontamination, fingerprints

DOCS = "doc_id long, text string, item_id string"
ITEM = "the old lighthouse keeper counted seven grey ships before the winter storm closed the narrow harbour for good"
OTHER = "rice fields near the river turn gold in late autumn when farmers bring in their second harvest of the year"


def plain_alignment(a, b):
    """Best local alignment score by the textbook recurrence."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_recurrence():
    rng = np.random.default_rng(1)
    a, b = rng.integers(1, 5, (50, 9)).astype(np.uint64), rng.integers(1, 5, (50, 14)).astype(np.uint64)
    assert decontamination.align(a, b).tolist() == [plain_alignment(x, y) for x, y in zip(a.tolist(), b.tolist())]


def test_verbatim_and_edited_items_are_found(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    words = ITEM.split()
    edited = " ".join(words[:5] + ["nine"] + words[6:12] + words[13:])
    rows = [
        (1, f"{filler} {ITEM.upper()}! {filler}", None), (2, edited, "x"), (3, filler, None), (4, None, None), (5, "", None),
        (6, f"{ITEM} {OTHER}", None), (None, ITEM, None), (7, ITEM, None), (7, ITEM, None), (8, "the winter storm closed early", None),
    ]
    items = spark.createDataFrame([(10, ITEM, 1), (11, OTHER, 2), (12, "too short", 3), (13, None, 4), (None, ITEM, 5), (10, ITEM, 1)], "item_id long, text string, doc_id long")
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or 0, r.item_id, r.score) for r in decontamination.benchmark_matches(docs, items).collect())
    assert [g[:2] for g in got] == [(0, 10), (1, 10), (2, 10), (6, 10), (6, 11), (7, 10), (7, 10)]
    assert all(score == 1 for doc_id, _, score in got if doc_id != 2) and 0.5 <= got[2][2] < 1
    assert decontamination.benchmark_matches(docs.limit(0), items).isEmpty()
    assert decontamination.benchmark_matches(docs, items.limit(0)).isEmpty()


def test_no_edited_copy_over_the_score_is_missed(spark):
    """Copies of made-up items, edited at even distances and at random, beside verbatim ones."""
    rng = random.Random(3)
    items = {i: [f"w{rng.randrange(400)}" for _ in range(n)] for i, n in enumerate([3, 4, 5, 8, 15, 15, 15, 20, 31, 50])}
    texts = [list(words) for words in items.values()]
    for words in items.values():
        texts += [[f"new{i}" if i % n == n - 1 else w for i, w in enumerate(words)] for n in (4, 5, 6)]
        texts += [[x for i, w in enumerate(words) for x in ([w, "more"] if i % n == n - 1 else [w])] for n in (2, 3)]
        for _ in range(12):
            texts.append([x for w in words for x in rng.choices([[w], ["new"], [], [w, "more"]], [80, 12, 4, 4])[0]])
    wanted = {(d, i) for d, text in enumerate(texts) for i, words in items.items() if 2 * plain_alignment(words, text) >= len(words)}
    docs = spark.createDataFrame([(d, " ".join(["before"] * 40 + t + ["after"] * 40)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == wanted


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"term{t}" for t in rng.zipf(1.3, 200) % 5000) for _ in range(40)]
    return [*texts, texts[3], "", None, "漢字😀 ab", "?!", "x" * 50_000]


def plain_fingerprints(texts):
    """The fingerprints by their definition, one text and subset after the other."""
    hashed = lambda data, seed=42: xxhash.xxh64(data, seed=seed).intdigest()
    terms = [{hashed(w.encode()) & (1 << 63) - 1 for w in regex.split(r"[^\p{L}\p{M}\p{N}]+", (t or "").lower()) if w} for t in texts]
    uses = Counter(place for found in terms for place in {x & (1 << fingerprints.LEXICON_BITS) - 1 for x in found})
    (low, high), rest = fingerprints.IDF_BAND, 63 - fingerprints.PART_BITS
    band = {place for place, n in uses.items() if low <= math.log(len(texts) / n) <= high}
    for text, found in zip(texts, terms):
        subsets = defaultdict(list)
        for x in sorted({x for x in found if x & (1 << fingerprints.LEXICON_BITS) - 1 in band} or found):
            subsets[x >> rest, int(math.log2(x & (1 << rest) - 1 | 1))].append(x)
        hashes = []
        for (part, size), members in sorted(subsets.items()):
            seed = 42
            for x in members:
                seed = hashed(x.to_bytes(8, "little"), seed)
            hashes.append(f"{part * 64 + size:03X}{seed & 0xFFFFFFFF:08X}")
        yield "-".join(hashes) or f"{hashed((text or '').encode()):X}"


def test_fingerprints_equal_the_plain_version(spark, corpus):
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").selectExpr("doc_id", "coalesce(text, '') as text")
    got = fingerprints.with_fingerprint(docs, "text", "fingerprint", fingerprints.lexicon_band(docs)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in got] == list(plain_fingerprints(corpus))


def test_any_changed_term_changes_the_fingerprint(spark):
    long = [f"word{i}" for i in range(2000)]
    texts = [long] + [[*long[:i], "other", *long[i + 1 :]] for i in range(0, 2000, 50)]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string")
    got = [r[0].split("-") for r in fingerprints.with_fingerprint(docs, "text", "f", [0] * (1 << fingerprints.LEXICON_BITS - 6)).select("f").collect()]
    assert all(f != got[0] and len(set(f) & set(got[0])) > 0.9 * len(f) for f in got[1:])


def test_fingerprints_of_whole_and_edited_texts(spark, corpus, tmp_path):
    spark.createDataFrame([(3 * i, t, "en") for i, t in enumerate(corpus)], "doc_id long, text string, fingerprint string").write.parquet(str(tmp_path / "documents.parquet"))
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    texts = [t or "" for t in corpus]
    assert [r.doc_id for r in got] == [3 * i for i in range(len(texts))]
    for r, text, following in zip(got, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[3].fingerprint == got[40].fingerprint and got[41].fingerprint == got[42].fingerprint
    assert np.mean([r.near_edited for r in got[:40]]) > np.mean([r.near_next for r in got[:40]]) + 0.2
