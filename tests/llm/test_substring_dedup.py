"""Recurring passages, planted in texts made up for the test."""

import random

import numpy as np

from promiseflow.llm import substring_dedup as S

random.seed(4)


def text(n):
    return [f"w{random.randrange(10**6)}" for _ in range(n)]


def test_windows_hold_every_run_under_its_smallest_token():
    code = np.random.default_rng(3).integers(0, 2**64, 300, dtype=np.uint64)
    row = np.repeat([0, 1, 2], [120, 20, 160])
    value = S.W.mix(code + np.uint64(1))
    for width in (14, 46):
        runs = {(i, int(i + np.argmin(value[i:i + width]))) for i in range(301 - width) if row[i] == row[i + width - 1]}
        windows = S.compact_windows(code, row, width).tolist()
        assert {(i, centre) for first, centre, last in windows for i in range(first, last - width + 2)} == runs


def found(spark, docs):
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    return S.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()


def test_passage_in_many_surroundings_is_found_in_each(spark):
    line, docs, planted = text(12), [], set()
    for i in range(40):  # a line that all texts hold stands inside each passage
        passage = text(19) + line + text(19)
        for k in range(3):
            changed = list(passage)
            if k == 1:
                changed[25] = "changed"
            if k == 2:
                changed.insert(15, "added")
            docs.append(text(random.randint(0, 80)) + changed + text(random.randint(0, 80)))
            if k:
                planted.add(len(docs) - 1)
    docs += [text(60) + line + text(60) for _ in range(200)]
    out = found(spark, docs)
    assert {r.doc_id for r in out} == planted
    assert all(r.match_id // 3 == r.doc_id // 3 for r in out)


def test_copies_are_found_whatever_else_repeats(spark):
    passage = text(50)
    twice = text(30) + passage + text(70) + passage + text(20)
    stray = text(20) + passage[20:32] + text(90) + passage + text(10)
    out = found(spark, [text(40) + passage + text(40), twice, stray])
    places = sorted((r.doc_id, r.first_word, r.end_word) for r in out if r.match_id == 0)
    for (doc, first, end), (wanted, at) in zip(places, [(1, 30), (1, 150), (2, 122)], strict=True):
        assert doc == wanted and abs(first - at) <= 5 and abs(end - at - 50) <= 5


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    common, line = text(60), text(12)
    docs, planted = [text(random.randint(0, 300)) for _ in range(80)], set()
    for i in range(80, 160):
        words = text(random.randint(0, 200))
        passage = common if i % 3 == 0 else random.choice([d for d in docs[:80] if len(d) > 60])[:55]
        passage = list(passage)
        if i % 2:
            passage[50] = "changed"
        at = random.randint(0, len(words))
        docs.append(words[:at] + passage + words[at:])
        planted.add(i)
    docs += [text(100) + line + text(100) for _ in range(30)]
    rows = [(i, " ".join(d), "x") for i, d in enumerate(docs)] + [(900, None, ""), (901, "", ""), (None, " ".join(docs[81]), "")]
    out = S.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, match_id string")).collect()
    assert {r.doc_id for r in out} >= planted - {min(i for i in planted if i % 3 == 0)}
    assert {r.doc_id for r in out} <= planted
    for r in out:
        a, b = docs[r.doc_id][r.first_word:r.end_word], docs[r.match_id][r.match_word:]
        assert len(a) >= 50 and len(set(a) & set(b[:len(a) + 10])) >= 0.8 * len(a)
    assert not S.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count()


def test_link_is_found_between_others_that_only_share_a_line(spark):
    # Made-up texts: all hold a line; the second and fourth go on alike but for one word.
    line, rest = text(29), text(20)
    docs = [text(40) + line + (text(1) + rest if i in (1, 3) else []) + text(40) for i in range(6)]
    assert {(r.doc_id, r.match_id) for r in found(spark, docs)} == {(3, 1)}


def similar(a, b):
    """Whether some 46 tokens of ``a`` are at least 0.8 similar to a run of about as many of ``b``, by trying all."""
    a, b = ([tuple(x[i:i + 5]) for i in range(len(x) - 4)] for x in (a, b))
    if len(set(a) & set(b)) < 36:
        return False
    for i in range(len(a) - 45):
        own = set(a[i:i + 46])
        for j in range(len(b)):
            for size in range(46, min(58, len(b) - j) + 1):
                other = set(b[j:j + size])
                if len(own & other) >= 0.8 * len(own | other):
                    return True
    return False


def test_recall_against_trying_all_passages(spark):
    # Made-up texts that share passages with words changed, put in or left out at one to three places.
    random.seed(4)
    line, docs = text(20), []
    for _ in range(40):
        passage = text(random.randint(46, 75))
        for _ in range(random.randint(1, 4)):
            changed = list(passage)
            for _ in range(random.randint(0, 3)):
                at = random.randrange(len(changed))
                changed[at:at + random.randint(0, 2)] = text(random.randint(0, 2))
            docs.append(text(random.randint(0, 30)) + random.choice([line, []]) + changed + text(random.randint(0, 30)))
    random.shuffle(docs)
    wanted = {i for i, d in enumerate(docs) if any(similar(d, e) or similar(e, d) for e in docs[:i])}
    got = {r.doc_id for r in found(spark, docs)}
    assert len(wanted) > 25 and len(got & wanted) >= 0.9 * len(wanted)
    assert len(got - wanted) <= 0.05 * len(docs)
