import os

import pytest
from tokenizers import Tokenizer

from mastline.llm import pieces
from mastline.llm.tokens import WORD_TOKENIZER, add_token_counts, document_token_counts, tokenizer_path
from tests.llm.samples import odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def test_counts_equal_the_library_on_odd_texts(spark, tokenizer):
    texts = odd_texts(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in add_token_counts(docs, tokenizer_path(WORD_TOKENIZER)).collect()}
    for i, t in enumerate(texts):
        want = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((t or "").encode()), want > 2048), repr(t)[:200]


def test_windows_narrower_than_a_text_change_nothing(tokenizer, monkeypatch):
    import pyarrow as pa

    from mastline.llm.tokens import count_tokens
    monkeypatch.setattr(pieces, "WINDOW", 64)
    texts = odd_texts(50)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert count_tokens(pa.array(texts), tokenizer_path(WORD_TOKENIZER)).tolist() == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert add_token_counts(docs, tokenizer_path(WORD_TOKENIZER)).count() == 0


def test_documents(spark, sf001, tokenizer):
    rows = document_token_counts(spark, sf001).collect()
    texts = dict(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    assert all(r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) for r in rows)
