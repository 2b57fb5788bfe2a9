"""The tokenization automaton against the library it must equal, and against plain merging."""

import os
import random

import pytest
from tokenizers import Tokenizer

from promiseflow.llm import merge_automaton

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test: odd white space, marks, scripts, the end-of-text string and long runs.
PARTS = ["the", " of", "'ll", "Ärger", "日本語", "😀", "\n", "  ", "\t", "123", "...", "<|endoftext|>", "́", "\xa0", "\x1c",
         "\x85", "zzxq", "\r\n", "İ", "aaaa"]


def merged(word: list, merges: list) -> list:
    """Apply each merge to the whole word, from left to right, in the order of the list."""
    for a, b, joined in merges:
        i = 0
        while i < len(word) - 1:
            if word[i:i + 2] == [a, b]:
                word[i:i + 2] = [joined]
            i += 1
    return word


def test_automaton_accepts_what_merging_gives():
    rng = random.Random(5)
    for _ in range(200):
        labels = {0: b"a", 1: b"b", 2: b"c"}
        merges = []
        for joined in range(3, rng.randint(3, 25)):
            a, b = rng.choices(list(labels), k=2)
            if labels[a] + labels[b] not in labels.values():
                labels[joined] = labels[a] + labels[b]
                merges.append((a, b, joined))
        automaton = merge_automaton.Automaton(labels, merges)
        for _ in range(40):
            word = [rng.randrange(3) for _ in range(rng.randrange(14))]
            found = automaton.encode(b"".join(labels[i] for i in word))
            assert list(found) == merged(word, merges), (merges, word)


def test_merges_out_of_order_are_refused():
    labels = {0: b"a", 1: b"b", 2: b"ab", 3: b"abb"}
    with pytest.raises(ValueError):
        merge_automaton.Automaton(labels, [(2, 1, 3), (0, 1, 2)])


def test_texts_equal_library_and_decode(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a" * 20000, "ab " * 20000, *("".join(rng.choices(PARTS, k=n)) for n in range(1, 150))]
    # Repeated rows, and columns named like the results.
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded int").repartition(5)
    plain = Tokenizer.from_file(VOCABULARY)
    out = merge_automaton.decode_ids(merge_automaton.encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    assert len(out) == len(rows)
    for r in out:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == plain.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_cut_characters_null_ids_and_empty_tables(spark):
    ids = Tokenizer.from_file(VOCABULARY).encode("日", add_special_tokens=False).ids[:1]
    docs = spark.createDataFrame([(1, ids), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    found = {r.doc_id: r.decoded for r in merge_automaton.decode_ids(docs, VOCABULARY).collect()}
    assert found == {1: Tokenizer.from_file(VOCABULARY).decode(ids), 2: None, 3: ""}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert merge_automaton.decode_ids(merge_automaton.encode_texts(none, VOCABULARY), VOCABULARY).count() == 0
