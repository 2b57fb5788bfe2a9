"""Quality counts and personal data against plain Python versions, on rows made up for the test."""

import random
import re
from collections import Counter

from promiseflow.llm import pii, quality_rules

random.seed(5)
VOCAB = ["the", "of", "river", "Ärger", "stone,", "😀", "a#b", "over", "x*"]


def made_up_texts():
    texts = [None, "", " \n\t ", "one", "two words", "a b c a b c", "x y z", "line\nline\n\nline\r\nline"]
    for n in (3, 60, 400, 5000):
        texts.append(" ".join(random.choice(VOCAB) + random.choice(["", "\n", " "]) for _ in range(n)))
        texts.append(" ".join(f"w{random.random()}" for _ in range(n)))
    return texts + texts[:3]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, kept int")
    rows = quality_rules.quality_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_unusual_documents_of_a_source_are_rejected(spark):
    def text(i, junk):
        return " ".join(f"word{(i * 7919 + k * 31) % 100003}" + ("###" if junk else "") for k in range(80))

    rows = [(i, text(i, i % 9 == 0), "en", f"s{i % 2}") for i in range(600)]
    out = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert all(r.kept == (r.doc_id % 9 != 0) for r in out.collect())


def test_repetition_is_judged_by_what_the_source_usually_has(spark):
    def text(i, repeated):
        words = [f"word{i}x{k}" for k in range(100)]
        return " ".join(words[:100 - repeated] + words[:repeated // 2] * 2)

    rows = [(i, text(i, 20 if i % 2 and i % 10 < 4 or i == 300 else 0), "en", f"s{i % 2}") for i in range(600)]
    out = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in out.collect() if not r.kept} == {300}


def test_thresholds_move_smoothly_as_a_source_grows(spark):
    high = []
    for n in (99, 101):
        rows = [("en", "large", 4 + i % 3 * 1.0) for i in range(1000)] + [("en", "small", 14 + i % 7 * 1.0) for i in range(n)]
        signals = spark.createDataFrame(rows, "lang string, source string, word_length double")
        for s in quality_rules.SIGNALS:
            signals = signals if s == "word_length" else signals.selectExpr("*", f"0D as {s}")
        high.append(quality_rules.thresholds(signals).where("source = 'small'").first().word_length_high)
    assert abs(high[0] - high[1]) < 0.5


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.quality_verdicts(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, digits[::-1])))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(found)]


def test_spans_match_plain_version(spark):
    # Addresses and numbers below are made up for the test.
    texts = [None, "", "😀 a@b.c..d@e.f x_a@b.c_d@e.ff", "call +1 (555) 010-9999.", "pay 4111 1111 1111 1111 now",
             "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.255 99999999999999999999.1.1.1", "+" + "1" * 40, "a@b." * 30]
    parts = ["a", "@", ".", "b-c", "4111 1111-1111 1111", " ", "+", "1", "22", "(", "255", "é", "_", "\n", "10.0.0.1"]
    texts += ["".join(random.choice(parts) for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.pii if s.kind in pii.BASE] == plain_spans(texts[r.doc_id])


def test_long_runs_take_linear_time(spark):
    texts = ["x" * 300000, "1" * 300000, "x@" + "a." * 50000 + "a", "+1" + " " * 50000, "A" * 200000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: [("email", 0, 100003)], 3: [], 4: []}


def test_context_and_checksum_decide_added_kinds(spark):
    # Account and identity numbers below are made up for the test.
    texts = ["bank account GB82 WEST 1234 5698 7654 32 here", "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.pii] for r in pii.find_personal_data(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["national_id"], 3: []}


def test_context_counts_on_both_sides_and_across_a_list(spark):
    # Identity numbers below are made up for the test.
    texts = ["SSN 123-45-6789, 987-65-4321", "123-45-6789 (SSN)", "ssn " + "x" * 60 + " 123-45-6789 " + "x" * 60 + " ssn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.pii if s.kind == "national_id"] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: [(4, 15), (17, 28)], 1: [(0, 11)], 2: []}


def test_quantiles_are_close_to_exact_ones_in_any_order(spark):
    values = [0.0] * 300 + [random.lognormvariate(0, 3) for _ in range(1700)]
    found = []
    for parts in (1, 7):
        rows = spark.createDataFrame([("g", v) for v in values], "g string, x double").repartition(parts)
        sketches = quality_rules.quantile_sketches(rows, ["x"], ["g"])
        found.append(quality_rules.quantiles(sketches, ["x"], []).first())
        random.shuffle(values)
    assert found[0] == found[1] and found[0].n == 2000
    values.sort()
    assert found[0].x_low == 0
    for got, exact in ((found[0].x_mid, values[999]), (found[0].x_high, values[1799])):
        assert abs(got / exact - 1) < 0.01


def test_context_counts_wherever_a_span_stands(spark):
    # Identity numbers made up for the test.
    rows = [(n, "é" * n + " SSN 123-45-6789 and " + "x" * n + " 987-65-4321 (tax)") for n in range(0, 600, 7)]
    out = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in out:
        assert [r.text[s.start:s.end] for s in r.pii] == ["123-45-6789", "987-65-4321"]
