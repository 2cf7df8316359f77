import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mastline.llm.subwords import PIECE_MODEL
from mastline.llm.tokens import tokenizer_path
from mastline.sources.store import persist


def test_stages_on_documents(spark, sf001, scratch):
    """Each stage takes what the one before it kept, and only removes documents or lines of them."""
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r.text or "" for r in docs.collect()}
    n_removed = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = persist(stage(spark, docs, sf001), os.path.join(scratch, name))
        after = {r.doc_id: r.text or "" for r in docs.collect()}
        assert docs.count() == len(after) > 0 and set(after) <= set(before), name
        n_removed[name] = len(before) - len(after)
        if name != "encoding":
            assert docs.columns == columns, name
            assert all(set(text.split("\n")) <= set(before[i].split("\n")) for i, text in after.items()), name
            before = after
    assert n_removed["toxicity"] and n_removed["near_dedup"] and n_removed["decontamination"]
    assert n_removed["line_dedup"] == n_removed["encoding"] == 0
    library = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert all(r.ids == library.encode(before[r.doc_id]) for r in docs.collect())
