import math
import random

from pyspark.sql import functions as F

from cargobloom.llm import vector_codes


def plain_codes(vectors, entries, rounds):
    """Codes by trying every entry, with Python's integers."""
    cells = {i: [[math.floor(1024 * x) for x in v[p : p + len(v) // 4]] for p in range(0, len(v), len(v) // 4)] for i, v in vectors}
    books = [[cells[i][p] for i in sorted(cells)[:entries]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    find = lambda part, book: min((apart(part, entry), n) for n, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cells.values():
                groups.setdefault(find(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else entry for n, entry in enumerate(book)]
    best = {i: [find(v[p], books[p]) for p in range(4)] for i, v in cells.items()}
    return {i: ("".join(f"{n:02x}" for _, n in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def test_codes_equal_trying_every_entry(spark):
    random.seed(5)
    for n, scale in ((700, 1.0), (400, 100.0), (9, 1.0)):  # few coarse values, so that many distances are equal
        vectors = [(i * 3 - 50, [random.randint(-4, 4) / 8 * scale for _ in range(8)]) for i in range(n)]
        odd = [(1, None, 0), (2, [0.5, None] * 4, 0), (4, [float("nan")] * 8, 1), (5, [float("inf")] * 8, 1)]
        rows = [(i, v, i % 3 or None) for i, v in vectors] + [r for r in odd if n > 9]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code long").repartition(3)
        usable = vector_codes.usable(table)
        books = vector_codes.learn_codebooks(usable)
        expected, plain_books = plain_codes(vectors, 256, 4)
        assert books.tolist() == plain_books
        assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode(usable, books).collect()} == expected


def test_no_usable_vectors_and_short_ones(spark):
    table = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<float>")
    usable = vector_codes.usable(table)
    assert vector_codes.encode(usable, vector_codes.learn_codebooks(usable)).isEmpty()
    ragged = spark.createDataFrame([(None, [1.0] * 6), (1, []), (1, [1.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    got = vector_codes.encode(ragged, vector_codes.learn_codebooks(ragged)).orderBy("vec_id", "code")
    assert [(r.vec_id, r.error) for r in got.collect()] == [(None, 0), (1, 0), (1, 0), (1, 0)]
    assert got.where("vec_id = 1").select(F.countDistinct("code")).first()[0] == 2
