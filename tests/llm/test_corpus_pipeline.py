"""All stages of the corpus pipeline on a small made-up folder."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, __rank int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents invented for the test: prose, junk, insults, copies, a benchmark item, missing and repeated ids."""
    rng = random.Random(9)
    nouns = [a + b for a in ("stone", "river", "cloud", "garden", "market", "harbour") for b in ("", "s", "side", "ward", "fold")]
    prose = lambda n: " ".join(" ".join(rng.choices(nouns, k=rng.randint(6, 11))).capitalize() + "." for _ in range(n))
    rows, labels = [], []
    for key in range(300):
        kind = key % 6
        text = prose(12)
        if kind == 4:
            text = " ".join("".join(rng.choices("#$%&!|<>=0123456789", k=12)) for _ in range(60))
        if kind == 5:
            text = " ".join("You wretched blockhead." if i % 3 == 0 else prose(1) for i in range(12))
        rows.append((key, text))
        labels.append((key, int(kind != 4), int(kind == 5)))
    item = " ".join(rng.choices([f"quiz{i}" for i in range(200)], k=40))
    clean, toxic = rows[0][1], rows[5][1]
    extra = {"copies": [(1000, prose(12))] * 3, "leak": [(1001, prose(6) + " " + item + " " + prose(6))],
             "unnamed": [(None, prose(12)), (None, toxic + " Blockhead.")], "shared id": [(1002, prose(12)), (1002, toxic + " Wretched.")],
             "empty": [(1003, None), (1004, "")]}
    rows += [row for part in extra.values() for row in part]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, "en", "made up", len(t or ""), 1) for k, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, extra, clean


def test_stages_judge_rows_and_not_ids(spark, folder):
    path, extra, clean = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns
        target = f"{path}/{stage.__name__}"
        kept.write.parquet(target)
        docs = spark.read.parquet(target)
    texts = [row.text for row in docs.collect()]
    assert texts.count(extra["copies"][0][1]) == 1 and clean in texts
    assert extra["leak"][0][1] not in texts
    for part in ("unnamed", "shared id"):
        good, bad = (text for _, text in extra[part])
        assert good in texts and bad not in texts
    assert sum("blockhead" in (text or "") for text in texts) == 0
    assert sum("#" in (text or "") for text in texts) == 0
    assert sum(row.doc_id is not None and row.doc_id < 300 for row in docs.collect()) > 190


def test_empty_documents(spark, folder):
    path = folder[0]
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, path).collect() == []
