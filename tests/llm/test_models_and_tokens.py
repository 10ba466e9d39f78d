import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cargobloom.llm import language_id, pieces, token_files, toxicity
from tests.conftest import data_root

ODD_TEXTS = ["Hello  world,\n a ▁ 漢字 test😀", "", " ", None, "x" * 3000, "the cat the cat the cat sat", " a\x1cb c ̈d"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(9 - i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "twice", None), (3, "twice", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_pieces_round_trip_and_best_score(spark, odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = pieces.decode(pieces.encode(odd_docs, file), file).collect()
    assert all(r.decoded == (r.text or "") for r in got) and len(got) == 10
    model = pieces.load_pieces(file)
    spelled = {model.text[a:b].tobytes(): i for i, (a, b) in enumerate(zip(model.ends[:-1], model.ends[1:])) if i > 258}

    def best(word):
        if not word:
            return 0.0
        options = [best(word[n:]) + model.score[spelled[word[:n]]] for n in range(1, len(word) + 1) if word[:n] in spelled]
        return max([best(word[1:]) + model.byte_score, *options])

    for word in ("tokenizing", "ñandú", "qzxj"):
        ids, _ = pieces.encode_texts(model, [word])
        assert np.isclose(sum(model.score[i] if i > 258 else model.byte_score for i in ids), best(b" " + word.encode()))


def test_token_files_equal_the_tokenizer(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 40)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(odd_docs, file, str(tmp_path / "tokens"))
    tokenizer = Tokenizer.from_file(file)
    got = token_files.read_token_files(spark, str(tmp_path / "tokens"), tokenizer.get_vocab_size()).orderBy("start").collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    start = 0
    assert [r.doc_id for r in got] == [None, 3, 3, 3, 4, 5, 6, 7, 8, 9]
    for r in got:
        ids = np.frombuffer(r.ids, "<i4").tolist()
        if r.doc_id != 3:
            assert ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_spans_are_tokenized_once_for_several_shards(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, plain = [], token_files.span_ids
    monkeypatch.setattr(token_files, "span_ids", lambda t, found: asked.append(found) or plain(t, found))
    monkeypatch.setattr(token_files, "KEPT_SPANS", 6)
    ids = token_files.SpanIds(tokenizer)
    for found in (["flower", "Ñandú", "7"], ["rose", "flower"], [], ["Ñandú", "!!", "tulip"], ["rose", "tulip"], ["flower", "İzmir"], ["İzmir", "rose"]):
        values, begin, end = ids.find(pa.array(found, pa.large_string()))
        assert [values[a:b].tolist() for a, b in zip(begin, end)] == [tokenizer.encode(s, add_special_tokens=False).ids for s in found]
    assert asked == [["flower", "Ñandú", "7"], ["rose"], [], ["!!", "tulip"], [], ["İzmir"], ["rose"]]


def test_latin_words_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = [a + chr(c) + b for c in range(0xA1, 0x250) for a, b in (("", ""), ("A", "b"), ("é", "")) if not chr(c).isspace()]
    assert token_files.span_ids(tokenizer, found) == [e.ids for e in tokenizer.encode_batch(found, add_special_tokens=False)]


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = language_id.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").collect()
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_defined_scores(spark, odd_docs):
    assert {r.toxicity for r in toxicity.score(odd_docs, np.zeros((1 << toxicity.FEATURE_BITS) + 1)).collect()} == {0.5}
    model = language_id.train(odd_docs.selectExpr("doc_id", "text", "'en' as lang"))
    got = {r.text: (r.lang_pred, r.score > 0) for r in language_id.predict(odd_docs, model).collect()}
    assert got[None] == got[""] == got[" "] == ("und", False) and got["twice"][0] == "en"
    assert language_id.predict(odd_docs, language_id.train(odd_docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))).where("lang_pred != 'und'").isEmpty()
