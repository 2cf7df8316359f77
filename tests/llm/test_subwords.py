import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from mastline.llm.subwords import PIECE_MODEL, PieceEncoder, add_subwords, document_subwords
from mastline.llm.tokens import tokenizer_path
from tests.llm.samples import odd_texts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def test_backtracking_equals_the_library(library):
    encoder, rng = PieceEncoder(tokenizer_path(PIECE_MODEL)), random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choice(["a", "b", "e", "t", "h", "in", "ing", " ", "  ", "S", "=", "é", "\n", "漢", "🙂", "0"])
                       for _ in range(rng.randint(1, 25)))
        assert encoder.encode(" " + text) == library.encode(text), repr(text)


def test_odd_texts(spark, library):
    texts = odd_texts(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in add_subwords(docs, tokenizer_path(PIECE_MODEL)).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (want, library.decode(want) if want else ""), repr(texts[r.doc_id])[:200]


def test_empty_table(spark):
    assert add_subwords(spark.createDataFrame([], "text string"), tokenizer_path(PIECE_MODEL)).count() == 0


def test_documents(spark, sf001, library):
    texts = dict(spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect())
    rows = document_subwords(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
