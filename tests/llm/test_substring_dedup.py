import random
import re

from cargobloom.llm.substring_dedup import remove_repeated_passages


def by_brute_force(rows, n):
    """Removal of every word under a run of n words that started earlier, run by run."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = set()
        for i in range(len(words) - n + 1):
            run = tuple(words[i : i + n])
            if run in seen:
                cut.update(range(i, i + n))
            seen.add(run)
        out[doc_id] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut))
    return out


def result(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, **options).collect()}


def made_up_corpus(seed):
    """Invented texts that share, repeat and edit passages."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "ccc", "D"]) + str(rng.randrange(4))
    passages = [[word() for _ in range(rng.randrange(15, 90))] for _ in range(8)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            p = list(rng.choice(passages))
            if rng.random() < 0.5:
                p[rng.randrange(len(p))] = word()
            words += [word() for _ in range(rng.randrange(12))] + p[rng.randrange(5) :]
        rows.append((i * 3, rng.choice([" ", "\n", " \t", "  "]).join(words)))
    return rows


def test_equals_brute_force(spark):
    for seed in range(2):
        rows = made_up_corpus(seed)
        assert result(spark, rows) == by_brute_force(rows, 20)


def test_periodic_text_and_short_runs(spark):
    rows = [(1, "x y " * 40), (2, "x y " * 12), (3, "y " * 30), (4, None), (5, ""), (6, "  one  ")]
    assert result(spark, rows) == by_brute_force(rows, 20)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, text + " more")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (7, 30), (7, 30), (7, 30)]
    assert result(spark, []) == {}
