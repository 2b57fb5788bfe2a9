"""Runs of repeated words against a plain search over all periods."""

import random

from promiseflow.llm.jobs import repetition_report
from promiseflow.llm.repetition import collapse_repetition


def runs_of(words: list) -> list:
    """Every run by trying each period at each place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stop = i + q
            smaller = any(words[start:stop - p] == words[start + p:stop] for p in range(1, q))
            if stop - start >= max(6, 4 * q) and not smaller:
                found.append((start, stop - start, q))
            i += 1
    return sorted(found)


def repeating_text(rng: random.Random) -> str:
    """Made up for the test: stretches that repeat a few words, some nearly often enough to count."""
    words = []
    for _ in range(rng.randint(0, 6)):
        root = rng.choices("abcdefghij"[:rng.choice([1, 2, 3, 10])], k=rng.randint(1, 20))
        words += [root[i % len(root)] for i in range(int(len(root) * rng.choice([0.5, 1, 2.5, 3.9, 4, 4.2, 9])))]
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_runs_and_collapsed_text_equal_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "ß " * 3000, "x " * 5, "x " * 6, "a\x85a " * 4, *(repeating_text(rng) for _ in range(300))]
    # Repeated rows, null ids and columns named like the results and the working columns.
    rows = [(i or None, t, i, "id", "rest", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, id string, rest string, ends int").repartition(7)
    out = collapse_repetition(docs).collect()
    assert len(out) == len(rows)
    for r in out:
        words = (texts[r.doc_id or 0] or "").encode().split()
        runs = runs_of([w.decode() for w in words])
        assert [tuple(x) for x in r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert (r.id, r.rest, r.ends) == ("id", "rest", 1)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "nothing here"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert found[1][1:6] == (2, 0, 8, 2, 4000)
    assert found[2][1:6] == found[3][1:6] == (0, None, None, None, None)
    assert repetition_report(docs.where("false")).count() == 0
