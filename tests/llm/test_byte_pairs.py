import os

import numpy as np
import pytest
import tiktoken

from cargobloom.llm import byte_pairs

# Invented texts with runs that no chunk holds whole, mixed white space, and letters newer than the encoder's tables.
TEXTS = [
    "Hello  world, it's they'll\r\n\n\n  done 12345!!", None, "", " ", "x" * 5000, " " * 900 + "end", "don't " * 200, "\n\t 　 " * 150 + "a",
    "漢字かな交じり文。" * 60, "q՘Ᲊr ՘ a" * 80, "<|endoftext|>", "a\x00b\x1cc", "!?" * 700 + "'re" * 99, "é" * 300 + " 𝔘𝔫𝔦 ",
]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("size", [byte_pairs.CHUNK, 100, 7])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_file, size):
    library = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.load_vocabulary(ranks_file).ranks, special_tokens={})
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id " * 30, None), (50, "twice " * 90, None), (50, "twice " * 90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks_file, size), ranks_file).collect()
    expected = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got), key=key) == sorted(expected, key=key)


def test_no_documents_give_no_rows(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks_file), ranks_file).isEmpty()
