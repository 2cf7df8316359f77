import zlib
from collections import defaultdict

import pytest

from mastline.llm.sharding import assign_shards, shard_documents


def by_shard(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    return slots


def test_few_keys_move_and_only_into_the_new_shard(spark):
    rows = assign_shards(spark.range(60_000), ["id"], [1.0, 2.0, 1.0], new_weight=1.0).collect()
    slots = by_shard(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [round(len(slots[k]) / 60_000, 2) for k in range(3)] == [0.25, 0.5, 0.25]
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {3} and abs(len(moved) / 60_000 - 0.2) < 0.01


def test_null_keys_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None), (1, "b"), (2, "c")], "k long, slot string")
    got = assign_shards(rows, ["k"], [1.0] * 4).collect()
    assert len(got) == 6 and all(sorted(s) == list(range(len(s))) for s in by_shard(got).values())
    assert len({r.shard for r in got if r.k == 1}) == 1


def test_empty_table_and_bad_weights(spark):
    assert assign_shards(spark.range(0), ["id"], [1.0]).count() == 0
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), ["id"], [])


def test_documents(spark, sf001):
    texts = dict(spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect())
    rows = shard_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        assert r.grown_shard in (r.shard, 24)
