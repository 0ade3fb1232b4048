import random

import numpy as np
import pytest

from riskloom.llm.benchmark_leaks import FEATURES, common_subsequence, find_leaks, fit_projection
from riskloom.llm.word_arrays import word_hashes


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 40))] for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_copies_and_paraphrases_are_found(spark):
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "r", "st", "l")]  # an invented language
    text = lambda n: rng.choices(words, k=n)
    items = [text(40) for _ in range(12)]
    docs, wanted = [], set()
    for i in range(120):
        body = text(rng.randint(30, 400))
        if i % 4 == 0:
            item = i // 4 % 12
            own = list(items[item])
            if i % 8 == 0:
                for at in rng.sample(range(30), 3):
                    own[at] = rng.choice(words)
            cut = rng.randrange(len(body))
            body = body[:cut] + own + body[cut:]
            wanted.add((i, item))
        docs.append((i, " ".join(body), "x", 1))
    docs += [(900, None, "x", 1), (901, "", "x", 1), (None, "short", "x", 1)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, part string, feature int")
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(items)] + [(98, None), (99, " ")],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame, bench).collect()}
    assert found == wanted
    assert find_leaks(frame.limit(0), bench).collect() == [] == find_leaks(frame, bench.limit(0)).collect()


def test_whole_item_after_a_quote_is_found(spark):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "r", "st", "l")]  # an invented language
    items = [rng.choices(words, k=48) for _ in range(6)]
    docs = []
    for i, item in enumerate(items):
        edited = [rng.choice(words) if at % 12 == 11 else word for at, word in enumerate(item)]
        docs.append((i, " ".join(item[:20] + rng.choices(words, k=100) + edited)))
        docs.append((i + 10, " ".join(item[:20] + rng.choices(words, k=100))))
    docs += [(i, " ".join(rng.choices(words, k=200))) for i in range(100, 200)]
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(items)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(6)]
    assert all(r.common >= 44 / 48 for r in found)


def test_short_items_are_found_wherever_they_start(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}{d}" for a in "bdgk" for b in "aeiou" for c in "nrl" for d in "aeiou"]  # an invented language
    items = [rng.choices(words, k=size) for size in (8, 12, 15, 16, 17, 18, 22)]
    docs = [(100 * i + at, " ".join(rng.choices(words, k=40 + at) + item + rng.choices(words, k=60)))
            for i, item in enumerate(items) for at in range(8)]
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(items)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(doc, doc // 100) for doc, _ in docs]


def test_projection_is_fitted_to_all_passages(spark):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "r", "st", "l")]  # an invented language
    texts = [" ".join(rng.choices(words, k=160)) for _ in range(1_200)]
    table, _ = fit_projection(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert table.shape[0] == FEATURES
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    features = (word_hashes(data, np.array([0, len(data)]))[0] >> np.uint64(50)).astype(int)
    projected = table[features].reshape(-1, 16, table.shape[1]).sum(1)
    assert np.allclose(projected.T @ projected, np.eye(table.shape[1]), atol=0.01)


@pytest.mark.parametrize("replaced", [0.1, 0.2, 0.29])
def test_recall_against_checking_every_copy(spark, replaced):
    """Of the copies that the word tests accept, the search has to reach nine in ten, however many words are replaced."""
    rng = random.Random(7)
    stems = [f"{a}{b}{c}" for a in "bdgkmt" for b in "aeiou" for c in ("n", "r", "st", "l")]  # an invented language
    words = [a + b for a in stems for b in stems[::17]]
    weights = [1 / (rank + 5) for rank in range(len(words))]
    text = lambda n: rng.choices(words, weights, k=n)
    items = [text(rng.randint(15, 60)) for _ in range(40)]
    docs, wanted = [], set()
    for key in range(400):
        item = items[key % 40]
        copy = [rng.choices(words, weights)[0] if rng.random() < replaced else word for word in item]
        docs.append((key, " ".join(text(rng.randint(0, 90)) + copy + text(rng.randint(0, 90)))))
        whole, own = (np.array([words.index(word) for word in held]) for held in (item, copy))
        answer = whole[-max(1, len(whole) // 4):]
        if common_subsequence(whole, own) >= 0.7 * len(whole) and 2 * common_subsequence(answer, own) >= len(answer):
            wanted.add((key, key % 40))
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()}
    assert len(wanted) > 100 and len(found & wanted) >= 0.9 * len(wanted)
