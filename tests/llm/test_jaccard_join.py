import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cargobloom.llm import jaccard_join
from cargobloom.llm.jaccard_join import similar_documents


def by_brute_force(rows, width, percent):
    """Every pair of shingle sets compared; components by repeated minima."""
    sets = {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        n = max(1, len(words) - width + 1) if words else 0
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(n)}
    least = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(s), least[i]) for i, s in sets.items()}


def made_up_corpus(seed, n):
    """Invented texts in families: each text edits one of those before it."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.8:
            words = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = [word()]
        else:
            words = [word() for _ in range(rng.choice([1, 2, 4, 9, 12, 20, 30, 60, 150, 400]))]
        texts.append(words)
    rows = [(7 * i % 1009, " ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words)) for i, words in enumerate(texts)]
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE")]


def result(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}


@pytest.mark.parametrize("width, percent, slice_sets", [(3, 90, 1000), (5, 80, 1000), (3, 90, 4), (2, 70, 3)])
def test_equals_brute_force(spark, monkeypatch, width, percent, slice_sets):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", slice_sets)
    rows = made_up_corpus(width * percent, 250)
    assert result(spark, rows, width, percent) == by_brute_force(rows, width, percent)


def test_every_pair_right_at_the_threshold_is_linked(spark):
    """Made-up pairs of 72 shingles each that share 64 of 80."""
    rng, rows = random.Random(4), []
    for i in range(200):
        words = [f"w{rng.randrange(10**6)}" for _ in range(76)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:2], "x", *words[3:30], "y", *words[31:]]))]
    assert result(spark, rows, 5, 80) == {i: (72, i - i % 2) for i in range(400)}


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (9, "other words here")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs, 3, 90).collect()), key=str)
    assert got == [(5, None), (5, None), (9, 9), (None, None)]
    assert result(spark, [], 3, 90) == {}


def test_keys_that_several_tasks_hold_are_found_from_packed_bits():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 3000, np.uint64)
    tables = [jaccard_join.pack_keys(part) for part in (keys[:2000], keys[1500:], np.repeat(keys[:1], 5))]
    packed = pa.Table.from_batches(tables)
    assert packed.nbytes < 8 * 3505 * 2
    found = [jaccard_join.repeated_keys(packed.filter(pc.field("bucket") == b)) for b in packed.column("bucket").unique().to_pylist()]
    found = np.concatenate([t.column("key").to_numpy() for t in found]).view(np.uint64)
    assert set(found.tolist()) == {int(k) >> 20 << 20 for k in [*keys[1500:2000], keys[0]]}


def test_group_keys_are_not_stored(spark, monkeypatch):
    """They take more space than the texts."""
    written = {}
    materialize = jaccard_join.materialize
    monkeypatch.setattr(jaccard_join, "materialize", lambda df, label: written.setdefault(label, df.columns) and materialize(df, label))
    result(spark, [(1, "a b c d e f g"), (2, "a b c d e f g h")], 3, 80)
    assert written["shingle-sets"] == ["doc_key", "n_shingles", "node"]


def test_common_passages_do_not_join_clusters(spark, monkeypatch):
    """Made-up texts in similar pairs, each with one of four passages that many others hold too."""
    rng, rows, sizes = random.Random(6), [], []
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [words(50) for _ in range(4)]
    for i in range(0, 600, 2):
        own = words(50)
        rows += [(i, " ".join(own + passages[i % 8 // 2])), (i + 1, " ".join([*own[:20], "x", *own[21:], *passages[i % 8 // 2]]))]
    materialize = jaccard_join.materialize

    def spy(df, label):
        table = materialize(df, label)
        if label == "clusters":
            sizes.extend(r["count"] for r in table.groupBy("cluster").count().collect())
        return table

    monkeypatch.setattr(jaccard_join, "materialize", spy)
    assert result(spark, rows, 5, 80) == {i: (96, i - i % 2) for i in range(600)}
    assert sum(sizes) == 600 and max(sizes) < 10


def test_sets_of_one_group_are_connected_if_their_coordinates_allow_it():
    counts = np.zeros((7, jaccard_join.COORDINATES), np.int64)
    counts[[0, 1, 2, 5], :10] = 1
    counts[[3, 4, 6], 10:20] = 1
    found = jaccard_join.possible_links(np.array([8, 8, 8, 8, 8, 9, 9]), counts, 80)
    assert {frozenset(pair) for pair in found.tolist()} == {frozenset(p) for p in [(0, 1), (0, 2), (3, 4)]}
    assert len(jaccard_join.possible_links(np.zeros(0, np.int64), counts[:0], 80)) == 0


def test_memory_of_many_texts_stays_near_their_size():
    """A group's texts are taken apart in slices; all at once would need over forty times their size."""
    numbers = np.random.default_rng(5).integers(0, 1 << 20, (2000, 500))
    table = pa.table({"text": [" ".join(map(str, row)) for row in numbers.tolist()]})
    jaccard_join.table_sets(table.slice(0, 300), 5)
    tracemalloc.start()
    hashes, first = jaccard_join.table_sets(table, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * table.nbytes
    whole = jaccard_join.shingle_sets(table.column("text").combine_chunks(), 5)
    assert np.array_equal(hashes, whole[0]) and np.array_equal(first, whole[1])
