import zlib
from collections import Counter

import pytest

from riskloom.llm.rendezvous_shards import shard_documents, shard_of


def test_documents(spark):
    docs = spark.createDataFrame(
        [(i, f"täxt {i % 7}" * (i % 5), 1, "s") for i in range(5000)] + [(None, None, 1, "s")] * 300 + [(5, "x", 1, "s")],
        "doc_id bigint, text string, shard int, size string").repartition(5)
    rows = shard_documents(docs).collect()
    assert len(rows) == 5301
    assert {(r.doc_id, r.shard) for r in rows if r.doc_id == 5} == {(5, next(r.shard for r in rows if r.doc_id == 5))}
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40)
        if r.doc_id is not None and r.size != 17:
            text = (f"täxt {r.doc_id % 7}" * (r.doc_id % 5)).encode()
            assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        if r.doc_id is None:
            assert (r.size, r.text_crc32) == (16, 0)
    assert set(by_shard) == set(range(40))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    moved = sum(r.grown_shard == 40 for r in rows if r.doc_id is not None)
    assert 70 <= moved <= 180
    assert shard_documents(docs.limit(0)).collect() == []


def test_weights_set_the_shares(spark):
    keys = spark.range(20_000).select(shard_of("id", [1, 0, 3]).alias("s"), shard_of("id", [1, 0, 3, 4]).alias("t"))
    rows = keys.collect()
    share = Counter(r.s for r in rows)
    assert share[1] == 0 and abs(share[2] / 20_000 - 0.75) < 0.02
    assert all(r.t in (r.s, 3) for r in rows) and abs(sum(r.t == 3 for r in rows) / 20_000 - 0.5) < 0.02
    with pytest.raises(ValueError):
        shard_of("id", [0, 0])
