from itertools import permutations

from cargobloom.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
# Invented texts that fail different filters.
DOCS = [
    (1, LONG, "en", "x"), (2, LONG, "en", "x"), (3, "too short", "en", "x"), (4, "a a\x1ca\x0ba " * 60, "de", "x"),
    (5, LONG + " #1", "de", "x"), (6, LONG.upper(), None, "x"), (7, None, None, "x"), (8, "", "", "x"), (9, LONG, "fr", "x"),
    (None, LONG, "en", "x"), (10, LONG, "en", "x"), (10, LONG, "en", "x"), (11, LONG + "é" * 2000 + "A" * 200, "en", "x"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (6, 1, 0), (10, 1, None), (99, 1, 1), (None, 1, 1)]


def plain_audit(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    rows = []
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = text.encode().split()
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, *_ in docs),
        }
        rows.append((lang or "", {f for f in failed if failed[f]}, doc_id in good, doc_id in toxic))
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone, failing = [r for r in left if name in r[1]], [r for r in rows if r[0] == part and name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in failing),
                    sum(r[2] for r in gone), sum(r[3] for r in gone), name,
                ]
        for key in out:
            if key[0] == part:
                out[key][-1] = shapley[out[key][-1]]
    return out


def test_audit_equals_applying_every_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.order_report(filter_audit.failure_counts(docs, labels)).collect()
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got} == plain_audit(DOCS, LABELS) and len(got) == 4 * 600
    assert filter_audit.order_report(filter_audit.failure_counts(docs.limit(0), labels)).isEmpty()
