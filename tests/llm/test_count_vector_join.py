import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import count_vector_join as join
from tests.llm.test_near_duplicates import brute_force, made_up_rows


@pytest.mark.parametrize("block,frequent,shown", [(2_000_000, 1000, 0.3), (60, 3, 0.05)])
def test_components_match_all_pairs(spark, monkeypatch, block, frequent, shown):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(join, "FREQUENT", frequent)
    monkeypatch.setattr(join, "SHOWN", shown)
    rng = random.Random(6)
    passage = " ".join(rng.choices([f"p{i}" for i in range(50)], k=60))  # stands in many texts
    rows = made_up_rows() + [(5000 + i, passage + " " + " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60)))) for i in range(80)]
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in rows], "doc_id bigint, text string, `group` int, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.overlapping_documents(docs).collect()}
    assert got == brute_force(rows, 5, 80)


@pytest.mark.parametrize("rows,broadcast", [(30, False), (1000, True)])
def test_members_of_many_blocks_are_broadcast_only_if_few(spark, monkeypatch, rows, broadcast):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 100)
    monkeypatch.setattr(join, "BROADCAST_ROWS", rows)
    texts = spark.createDataFrame([(i, "x") for i in range(20)], "node bigint, text string")
    classes = texts.select(F.col("node").alias("class"), F.col("node").alias("first"), F.col("node").alias("set_a"),
                           F.lit(50).cast("bigint").alias("n_shingles"))
    groups = spark.range(1, 20).select(F.col("id").alias("node"), F.lit(0).cast("bigint").alias("root"))
    plan = join._verified_links(texts, classes, groups, 5, 80)._jdf.queryExecution().analyzed().toString()
    assert ("strategy=broadcast" in plan) == broadcast


def test_null_and_repeated_ids(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    docs = spark.createDataFrame([(None, one), (3, one), (3, two), (8, one), (9, two + " end"), (2, two + " the end")],
                                 "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in join.overlapping_documents(docs).collect()), key=str)
    assert got == [(2, 38, 2), (3, 36, 2), (3, 36, 3), (8, 36, 3), (9, 37, 2), (None, 36, None)]
    assert join.overlapping_documents(docs.limit(0)).collect() == []


def test_tree_leaves_out_no_similar_set():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(60):
        own = rng.integers(0, 2**63, rng.integers(1, 400)).astype(np.uint64)
        for _ in range(rng.integers(1, 9)):
            sets.append(np.unique(own))
            own = np.r_[own[rng.random(len(own)) > 0.08], rng.integers(0, 2**63, len(own) // 12).astype(np.uint64)]
            own = own if len(own) else sets[-1]
    tree = join.CountTree(sets, 80)
    looked_at = 0
    for i, one in enumerate(sets):
        found = set(tree.possible_partners(i, np.ones(len(sets), bool)).tolist())
        looked_at += len(found)
        for j, other in enumerate(sets):
            common = len(np.intersect1d(one, other))
            if 100 * common >= 80 * (len(one) + len(other) - common):
                assert j in found
    assert looked_at < len(sets) ** 2 / 10


def test_uses_are_counted_across_batches(monkeypatch):
    monkeypatch.setattr(join, "FREQUENT", 5)
    rng = random.Random(8)
    uses = {shingle: rng.choice([1, 1, 2, 3, 4, 5, 6, 30]) for shingle in range(60)}
    rows = [(shingle, 100 * shingle + i) for shingle, count in uses.items() for i in range(count)]
    for size in (1, 2, 7, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows[at:at + size])], ["shingle", "class"])
                   for at in range(0, len(rows), size)]
        got = [tuple(row.values()) for batch in join._shared_shingles(iter(batches)) for row in batch.to_pylist()]
        assert got == [(shingle, number, min(uses[shingle], 5)) for shingle, number in rows if uses[shingle] > 1]
