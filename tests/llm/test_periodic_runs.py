import random

from riskloom.llm.periodic_runs import find_periodic_runs, runs_of_texts


def brute_force(words):
    """Every maximal stretch for every period, unless a smaller period fits it."""
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            if len(stretch) >= max(6, 4 * q) and not any(
                    all(stretch[k] == stretch[k + d] for k in range(len(stretch) - d)) for d in range(1, q)):
                runs.append((i, len(stretch), q))
            i = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random words of small vocabularies with periodic stretches, some nested, some beside each other."""
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 5)):
            kind = rng.random()
            unit = rng.choices("ab" if kind < 0.5 else "abcdefgh", k=rng.randint(1, 17))
            if kind > 0.8:
                unit = unit * 2 + rng.choices("ab", k=2)
            words += (unit * rng.randint(1, 9))[:rng.randint(1, 150)]
        texts.append(words)
    return texts


def test_runs_match_brute_force():
    texts = made_up_texts()
    runs, counts = runs_of_texts([[word.encode() for word in text] for text in texts])
    at = 0
    for text, count in zip(texts, counts.tolist()):
        assert [tuple(run) for run in runs[at:at + count].tolist()] == brute_force(text)
        at += count
    assert at == len(runs) > 400


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "x " * 70_000), (5, "X x X x X x X x"), (5, "X x X x X x X x"),
            (None, "é\u00a0é " * 6), (7, "a b  c\nd"), (8, "a" * 100_000)]
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in rows], "doc_id bigint, text string, runs int, start string")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()]
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 70_000, 1)], "x"), (5, [(0, 8, 2)], "X x"),
                   (5, [(0, 8, 2)], "X x"), (None, [(0, 6, 1)], "é\u00a0é"), (7, [], "a b c d"), (8, [], "a" * 100_000)]
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_whole_texts_match_brute_force(spark):
    texts = made_up_texts()[:60]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    for row in find_periodic_runs(docs).collect():
        runs = brute_force(texts[row.doc_id])
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == collapse(texts[row.doc_id], runs)
