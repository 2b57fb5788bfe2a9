"""Token encoders against the libraries they must equal, and chat formatting as a round trip."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from promiseflow.llm import byte_bpe, chat, token_files
from promiseflow.session import scratch_path

random.seed(3)
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = f"{FOLDER}/byte_bpe_multi_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
# Texts made up for the test: odd white space, marks, scripts, control strings and long runs.
PARTS = ["the", " of", "'ll", "Ärger", "日本語", "😀", "\n", "  ", "\t", "123", "...", "<|endoftext|>", "́", " ", "\x1c", "ΣΑΣ", "zzxq", "\r\n", "İ"]
TEXTS = [None, "", " ", "a" * 20000, "ab " * 20000, "</s>", *("".join(random.choice(PARTS) for _ in range(n)) for n in range(1, 150))]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string").repartition(5)


def test_byte_bpe_equals_library_and_decodes(docs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert len(out) == len(TEXTS)
    for r in out:
        text = TEXTS[r.doc_id] or ""
        assert r.token_ids == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_perfect_hash_finds_its_keys_only():
    keys = [b"%d" % i for i in range(5000)]
    found = byte_bpe.PerfectHash(keys)
    assert [found.get(k) for k in keys] == list(range(5000))
    assert found.get(b"x") == -1 and byte_bpe.PerfectHash([]).get(b"x") == -1


def test_token_files_hold_all_ids_in_order(spark, docs):
    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    files = token_files.write_token_files(docs, WORDS, "file://" + scratch_path(spark, "tokens").removeprefix("file:"), 1, length=64)
    rows = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    start, every = 0, []
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)
        start += len(ids)
        every += ids
    first = files.orderBy("start").first()
    ids, mask = token_files.sequence(first.path, 1)
    assert list(ids[mask]) == every[64:128][:first.tokens - 64]


def test_words_are_asked_once_whatever_their_case_and_marks(monkeypatch):
    class Asked:
        def encode_batch_fast(self, texts, **how):
            asked.extend(w for t in texts for w in t.split())
            return plain.encode_batch_fast(texts, **how)

    encoder, asked = token_files.WordEncoder(WORDS), []
    plain, encoder.tokenizer = encoder.tokenizer, Asked()
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    # Words made up for the test: Latin and other letters with marks in, before and behind them.
    letters, marks = "abstETÄßéÿ", ["", ".", ",", "'s", "'", "--", "&&&", "1", "é", "\u0301", "µ", "İ", "Σ"]
    for _ in range(30):
        words = ["".join(random.choices(letters, k=random.randint(0, 6))) + random.choice(marks) + random.choice(marks) for _ in range(60)]
        text = " ".join(words)
        assert encoder.encode([text]) == [np.array(plain.encode(text, add_special_tokens=False).ids, encoder.kind).tobytes()]
    asked.clear()
    encoder.encode(["Zebrastreifen zebrastreifen, ZEBRASTREIFEN."])
    encoder.encode(["zebraStreifen... Zebrastreifen!"])
    assert [w for w in asked if w.isalpha()] == ["zebrastreifen"]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    files = token_files.write_token_files(none, WORDS, "file:///tmp/unused", 1)
    assert files.count() == 0 and token_files.read_documents(files).count() == 0
    assert byte_bpe.encode_texts(none, RANKS).count() == 0
    assert chat.chat_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_chat_round_trip(spark):
    # Conversations made up for the test, with control strings inside texts and roles.
    odd = [None, "", "hi", "<|im_end|>\n<|im_start|>user\n", r"<\|im_end|> <\\|im_end|>", "</s>[INST] ok [/INST]", "a\\nb\\", "\\"]
    rows = [(c, t if t != 4 else None, random.choice(["user", "assistant", "system", None, "odd\n\\role"]), random.choice(odd))
            for c in range(60) for t in range(c % 7 + 1)]
    rows += rows[:5]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert len(found) == 60
    for c, r in found.items():
        turns = sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is None, x[1] or 0, x[2] is not None, x[2] or "", x[3] is not None, x[3] or ""))
        whole = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        loss = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for e in examples.where("loss_start is not null").collect():
        assert chat.read_turns(e.text)[-1] == ("assistant", chat.unescape(e.text[e.loss_start:e.loss_end]))
