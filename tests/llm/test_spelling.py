"""Spelling variants against a comparison of every pair of words."""

import random
from collections import Counter

from promiseflow.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(rng: random.Random, n: int) -> set:
    """Words made up for the test, most of them an edit or two away from others."""
    words = {"".join(rng.choices("abé", k=rng.randint(7, 12))) for _ in range(n // 4)} | {"a" * i for i in range(7, 40)}
    while len(words) < n:
        word = rng.choice(sorted(words))
        i = rng.randrange(len(word))
        words.add(rng.choice([word[:i] + word[i + 1:], word[:i] + "ÿ" + word[i:], word[:i] + "b" + word[i + 1:]]).ljust(7, "a"))
    return words


def test_near_words_and_forms_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    counts = {w: 2 * 10 ** rng.randint(0, 6) + rng.choice([0, 1]) for w in made_up_words(rng, 700)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    near = {w: {v for v in counts if one_edit(w, v)} for w in counts}
    pairs = near_words(words).collect()
    assert len(pairs) == sum(map(len, near.values()))
    assert {(r.word, r.near) for r in pairs} == {(w, v) for w, found in near.items() for v in found}

    forms = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in forms.items() if counts[v] >= 10 * counts[w]}
    out = spelling_variants(words).collect()
    assert len(out) == len(counts)
    for r in out:
        root = r.word
        while root in forms:
            root = forms[root]
        form = forms.get(r.word)
        assert tuple(r) == (r.word, form, root, counts[r.word], len(near[r.word]), counts.get(form))


def test_one_large_group_and_very_long_words(spark):
    # More words of one group than are sliced together at a time, and words of thousands of letters.
    from promiseflow.llm import spelling
    words = ["sevente" + a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"] + ["x" * 5000, "x" * 5001, "x" * 2500 + "y" + "x" * 2500]
    rows, spelling.ROWS = spelling.ROWS, 100
    try:
        found = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long"))
        assert found.count() == 8 * 8 * 8 * 21 + 4 + 2
    finally:
        spelling.ROWS = rows


def test_counts_of_words(spark):
    # Repeated rows, nulls, capitals outside A-Z and letters next to other signs.
    texts = [None, "", "Straßen-Übersicht STRAßEN übersicht", "seventh7seventh SEVENTH_", "shorter"] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = Counter({"straßen": 4, "Übersicht": 2, "übersicht": 2, "seventh": 6, "shorter": 2})
    assert {r.word: r.n for r in word_counts(docs).collect()} == expected
    assert spelling_variants(word_counts(docs.where("false"))).count() == 0
