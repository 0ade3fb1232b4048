import random
import re

import pytest

from riskloom.llm import near_duplicates as nd


def brute_force(rows, size, percent):
    """Components from every pair of documents."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                     or ({tuple(words)} if words else set()))
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: (len(value), find(key)) for key, value in sets.items()}


def made_up_rows():
    """Copies, near copies in a chain, short and odd texts, all invented for the test."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, key = [], 100
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 7)):
            rows.append((key, " ".join(text)))
            key += rng.randint(1, 5)
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
    return rows + [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  TWO"), (6, "two one"),
                   (7, "É one"), (8, "é one"), (9, "a" * 70_000), (10, "x " * 60_000), (11, "X " * 50_000)]


@pytest.mark.parametrize("block_rows,block_shingles", [(4096, 2_000_000), (3, 60)])
def test_components_match_all_pairs(spark, monkeypatch, block_rows, block_shingles):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block_shingles)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in rows],
                                 "doc_id bigint, text string, bucket int, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           nd.near_duplicates(docs, shingle_words=4).collect()}
    assert got == brute_force(rows, 4, 80)


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (8, text)], "doc_id bigint, text string")
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()), key=str)
    assert rows == [(3, 3, True), (3, 3, True), (8, 3, False), (None, None, True)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicates(empty).collect() == []
