"""BPE by a tokenization automaton compiled from the merge list.

The automaton reads tokens. It starts with one state that loops over the 256
single bytes, so every byte sequence is accepted once, byte by byte. Each merge
``a b -> ab``, in order of the list, adds one gadget:

* the state behind ``a`` is split off and loses its arc ``b``: the pair can no
  longer be read in two steps;
* an arc ``ab`` appears wherever there is an arc ``a``, and leads to the state
  that was behind ``b`` until then.

In the end each word has exactly one accepted sequence, the one that applying
the merges gives. A state is known by the last token read, and gadgets share the
arcs they don't change: an arc is looked up by going back through the gadgets,
and kept in a table once it is known. Encoding follows the arcs whose labels spell
the word; decoding emits the labels.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from promiseflow.llm.words import pieces
from promiseflow.session import ship_package

#: Words of byte-level vocabularies: letters, digits or marks with the space before them, endings after ', white space.
WORD = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
#: Different words, and different arcs, that a worker keeps.
REMEMBERED = 1_000_000
START = -1


class Automaton:
    """Accepts each byte string by exactly one sequence of arcs, its BPE tokens.

    ``labels`` gives the bytes of each arc id, ``merges`` the pairs of ids with the
    id they become, in order. Both parts of a merge must come before it, and no
    token may be made twice; lists learned from text are like that.
    """

    def __init__(self, labels: dict[int, bytes], merges: Iterable[tuple[int, int, int]]) -> None:
        self.labels = labels
        self.longest = max(map(len, labels.values()), default=0)
        self.made = {i: 0 for i, label in labels.items() if len(label) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        self.steps = 0
        never = set()
        for step, (a, b, joined) in enumerate(merges, 1):
            if any(x not in self.made and x not in never for x in (a, b)) or joined in self.made:
                raise ValueError(f"merge {step} uses a token not made yet or makes one again: {labels[a]!r} {labels[b]!r}")
            if a in never or b in never or not self.has_arc(a, b):
                never.add(joined)  # earlier merges leave no such pair
                continue
            self.steps = self.cuts[a, b] = self.made[joined] = step
            self.parts[joined] = a, b
        #: Arcs looked up so far, by state.
        self.known: dict[int, dict[int, bool]] = {}
        self.n_known = 0
        # Labels as a tree: each node holds the arc that ends there and the next node for each byte.
        self.tree: list = [None, {}]
        for arc in self.made:
            node = self.tree
            for byte in labels[arc]:
                node = node[1].setdefault(byte, [None, {}])
            node[0] = arc

    def has_arc(self, state: int, arc: int) -> bool:
        """Whether the state behind one token has an arc for another, after all gadgets."""
        if state == START:
            return True
        made, step = self.made, self.steps
        while True:
            if self.cuts.get((state, arc), step + 1) <= step:
                return False
            if not made[state] and not made[arc]:
                return True
            if made[state] >= made[arc]:  # the state is a copy, taken just before its gadget made its cut
                step = min(step, made[state] - 1)
                state = self.parts[state][1]
            else:                         # the arc came where its first part was, after the cut
                step = min(step, made[arc])
                arc = self.parts[arc][0]

    def follows(self, state: int, arc: int) -> bool:
        """``has_arc`` by the table of known arcs."""
        row = self.known.get(state)
        if row is None or (found := row.get(arc)) is None:
            if self.n_known >= REMEMBERED:
                self.known.clear()
                self.n_known = 0
            found = self.known.setdefault(state, {})[arc] = self.has_arc(state, arc)
            self.n_known += 1
        return found

    def spelled(self, word: bytes, start: int) -> list[int]:
        """Arcs whose labels stand in the word from ``start`` on, shortest first."""
        node, found = self.tree, []
        for byte in word[start:start + self.longest]:
            node = node[1].get(byte)
            if node is None:
                break
            if node[0] is not None:
                found.append(node[0])
        return found

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The accepted sequence of arcs that spells the word.

        Takes the longest arc that the state has, and goes back where none leads on.
        Only one sequence leads to each place in the word, so no place is tried twice.
        """
        n, place, state = len(word), 0, START
        path, left, tried = [], [], set()
        arcs = self.spelled(word, 0)
        while place < n:
            if arcs:
                arc = arcs.pop()
                stop = place + len(self.labels[arc])
                if stop not in tried and self.follows(state, arc):
                    tried.add(stop)
                    path.append(arc)
                    left.append(arcs)
                    place, state = stop, arc
                    arcs = self.spelled(word, stop)
            else:
                place -= len(self.labels[path.pop()])
                arcs = left.pop()
                state = path[-1] if path else START
        return tuple(path)


class Words(dict):
    """Ids of words seen before; encodes a new one when it is asked for."""

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = automaton

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.automaton.encode(word.encode())
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Splits texts into words and runs them through the automaton of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"]
        if (model["type"], before["type"], before["add_prefix_space"]) != ("BPE", "ByteLevel", False) or spec["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        added = {token["content"]: token for token in spec["added_tokens"]}
        if any(token[flag] for token in added.values() for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that take in or need white space")
        letters, vocab = byte_letters(), model["vocab"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.automaton = Automaton(
            {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items() if token not in added},
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.added = {text: token["id"] for text, token in added.items()}
        self.labels = self.automaton.labels | {i: text.encode() for text, i in self.added.items()}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.words = regex.compile(WORD)
        self.known = Words(self.automaton)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the strings of added tokens become their ids."""
        found, start = [], 0
        for cut in self.cut.finditer(text) if self.cut else ():
            found += [self._plain(text[start:cut.start()]), [self.added[cut[0]]]]
            start = cut.end()
        found.append(self._plain(text[start:]))
        return np.fromiter(chain.from_iterable(found), np.int32)

    def _plain(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.known.__getitem__, self.words.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids, one after the other; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    return Tokenizer(path)


def _share(docs: DataFrame, path: str) -> str:
    """Give the executors a copy of the vocabulary file; return its name there."""
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    ``vocabulary`` is the path of a byte-level BPE file in JSON, on the machine that
    builds the plan. A null or empty text has no ids. All rows, repeated ones too,
    and other columns stay; a column named as ``ids`` is replaced.
    """
    name = _share(docs, vocabulary)
    kept = docs.drop(ids)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(SparkFiles.get(name))
        for part in pieces(batches, text):
            found = [tokenizer.encode(t or "") for t in part.column(part.schema.get_field_index(text)).to_pylist()]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(found))],
                                             [*part.schema.names, ids])

    return kept.mapInArrow(encoded, StructType([*kept.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of ids stands for; null ids give null, a column named as ``text`` is replaced."""
    name = _share(docs, vocabulary)
    kept = docs.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(part.schema.get_field_index(ids))
                found = [None if ids is None else tokenizer.decode(ids.values.to_numpy()) for ids in map(_or_none, lists)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, text])

    return kept.mapInArrow(decoded, StructType([*kept.schema, StructField(text, StringType())]))


def _or_none(value: pa.ListScalar) -> pa.ListScalar | None:
    return value if value.is_valid else None
