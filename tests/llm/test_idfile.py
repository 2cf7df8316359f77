import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from mastline.llm.idfile import decode_ranks, document_id_file, encode_ranks, read_ids, write_ids
from mastline.llm.tokens import WORD_TOKENIZER, tokenizer_path
from tests.llm.samples import odd_texts


def test_ranks_round_trip():
    for ranks in ([], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3]):
        assert decode_ranks(*encode_ranks(np.array(ranks, "<u4")), len(ranks)).tolist() == ranks


def test_round_trip_of_odd_texts(spark, scratch):
    texts = odd_texts(200)
    rows = [(i * 7 % 211, t, 0) for i, t in enumerate(texts)] + [(None, "no key", 0), (None, "no key", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    path = write_ids(docs, "doc_id", "text", tokenizer_path(WORD_TOKENIZER), os.path.join(scratch, "ids"))
    got = sorted(read_ids(spark, path).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)), 0
    want = sorted(([k, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]] for k, t, _ in rows),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert [r.key for r in got] == [k for k, _ in want]
    assert sorted(([r.key, r.ids] for r in got), key=lambda x: (x[0] is not None, x[0] or 0, x[1])) == want
    for r in got:
        assert r.start == at
        at += len(r.ids)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_ids(spark, write_ids(docs, "doc_id", "text", tokenizer_path(WORD_TOKENIZER), scratch + "/ids")).count() == 0


def test_documents(spark, sf001):
    texts = spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    rows = {r.doc_id: r for r in document_id_file(spark, sf001).collect()}
    tokenizer, at = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)), 0
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(rows[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
