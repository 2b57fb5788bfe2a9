"""Repeated lines against brute force, and the pipeline from end to end, on rows made up for the test."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from promiseflow.llm import line_dedup, words

random.seed(2)
VOCAB = [f"{a}{b}{c}" for a in "bcdfghjklm" for b in "aeiou" for c in ("", "n", "r", "É")]


def made_up_documents():
    lines = [" ".join(random.choices(VOCAB, k=random.randint(0, 30))) for _ in range(120)]
    docs = []
    for _ in range(150):
        own = []
        for _ in range(random.randint(0, 6)):
            words = random.choice(lines).split()
            for _ in range(random.choice([0, 0, 1, 2, 6])):
                words.insert(random.randint(0, len(words)), random.choice(VOCAB))
            own.append(random.choice([" ", "  "]).join(words))
        docs.append("\n".join(own))
    return [None, "", "\n\n", *docs, docs[0], docs[0]]


def brute_force(docs):
    earlier, kept = [], {}
    for i, text in enumerate(docs):
        lines = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if words:
                if not any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                    lines.append(line)
                earlier.append(words)
            else:
                lines.append(line)
        kept[i] = None if text is None else "\n".join(lines)
    return kept


def test_equal_words_have_equal_codes_wherever_they_stand():
    texts = ["", None, "a", "a\x0bb é", " end", "x" * 100_000 + " a", "a b " * 30_000, "w" * 40_000 + " " + "v" * 70_000 + " u", "x" * 100_000]
    found = words.find_words(*words.text_bytes(pa.array(texts, pa.string())))
    split = [(i, w) for i, t in enumerate(texts) for w in (t or "").split()]
    assert found.row.tolist() == [i for i, _ in split]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for _, w in split))}
    pairs = set(zip(found.code.tolist(), (number[w] for _, w in split), strict=True))
    assert len(pairs) == len(number) == len({code for code, _ in pairs})


def test_sets_with_a_possible_partner_are_the_same_in_small_and_large_buckets():
    random_sets = np.random.default_rng(5)
    for count in (3, 12, 60, 400):
        size = np.sort(random_sets.integers(3, 20, count))
        key, place = np.zeros(count, np.int64), random_sets.integers(0, 3, count)
        order = np.lexsort((place, size))
        sketch = np.uint64(1) << random_sets.integers(0, 64, (count, 2)).astype(np.uint64)
        rows = line_dedup._Rows(key, place[order], size[order], sketch, 0.8)
        keep = np.zeros(count, bool)
        rows.find(keep, larger=False)
        rows.find(keep, larger=True)
        a, b = np.triu_indices(count, 1)
        near = rows.may_match(a, b)
        assert set(np.flatnonzero(keep)) == {*a[near], *b[near]}


def test_later_matches_go(spark):
    texts = made_up_documents()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, line int").repartition(6)
    out = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in out} == brute_force(texts)
    assert sum(r.n_removed for r in out) > 100
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def test_short_lines_go_too(spark):
    texts = ["All rights reserved.\none", "x y\nAll rights reserved.\none", "a b c d", "a b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {0: texts[0], 1: "x y", 2: "a b c d", 3: ""}


def test_lines_from_a_template_stay(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "concat('Order number shipped on ', 7000000 + id * 13) as text", "1 as doc", "2 as _doc", "3 as lines")
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_removed"]
    assert out.where("n_removed > 0 or text not like 'Order%' or doc + _doc + lines <> 6").count() == 0
    assert out.count() == 20000


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "a b c\nd e f"), (1, "a b c"), (None, "d e f"), (2, "x\nd e f"), (2, None)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "-") for r in out) == [(0, "d e f"), (1, "a b c"), (1, "a b c"), (2, "-"), (2, "x")]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    def text(n=80):
        return " ".join(f"{random.choice(VOCAB)}{random.choice(VOCAB)}" for _ in range(n))

    leak = text(30)
    clean = [text() for _ in range(40)]
    texts = [*clean, clean[3], clean[5] + " end", text(40) + " " + leak + " " + text(10), "too short", " ".join(["word###"] * 90), None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= out
    assert not out & {42, 43, 44, 45} and len(out & {40, 41}) <= 1  # copies lose their only line; one empty text may stay


def test_stages_take_odd_rows_and_columns_of_any_name(spark, tmp_path):
    long = " ".join(random.choice(VOCAB) + random.choice(VOCAB) for _ in range(20000))
    texts = [None, "", "x", long, " ".join(random.choice(VOCAB) + random.choice(VOCAB) for _ in range(80))]
    extra = ["rejected", "later", "leaked", "doc", "lines", "host", "component_id", "code", "first"]
    rows = [(i, t, None, None, None, *extra) for i, t in enumerate([*texts, texts[4]])] + [(None, texts[4], "en", "s", 5, *extra)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'{c} string' for c in extra)}")
    spark.createDataFrame([(0, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept = out.collect()
        assert {3, 4} <= {r.doc_id for r in kept} and all([r[c] for c in extra] == extra for r in kept)
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
