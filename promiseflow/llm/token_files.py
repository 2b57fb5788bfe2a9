"""Token ids in Arrow files of equal-length sequences that map into memory.

Documents are tokenised, closed with an end id and packed, in ascending doc_id
order, into sequences of one length. Each file is an Arrow IPC file whose
batches hold two fixed-size-list columns, the ids and a mask of bytes that is 0 on
padding, so any sequence is found by its number without copying or parsing. A
smaller Arrow file beside it names the documents and where each one starts.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promiseflow.session import materialize, ship_package

#: Ids in a sequence, and sequences in a batch of a file.
LENGTH, BATCH = 2048, 256
#: Different words whose ids a worker keeps between batches.
REMEMBERED = 1_000_000
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[ \t\n\r\f\v]+")
_LETTERS = string.ascii_letters + "".join(chr(i) for i in range(0xC0, 0x100) if chr(i).isalpha())
_LATIN = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]*)")


class WordEncoder:
    """A tokenizer that drops white space, asked once for each different word.

    If it takes Latin words in lower case, whole and apart from marks behind them, it is asked once whatever the case and
    the marks, and for many words in one text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.joins = bool(suffix) and self._parts_latin_words()
        #: Ids that end a word.
        self.last = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix)
                              for i in range(self.tokenizer.get_vocab_size())])

    def _parts_latin_words(self) -> bool:
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return (normal is not None and parts is not None and normal.normalize_str(_LETTERS) == _LETTERS.lower()
                and len(parts.pre_tokenize_str(_LETTERS.lower())) == 1
                and all(len(parts.pre_tokenize_str("a" + mark)) == 2 for mark in string.punctuation))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text, packed as little-endian integers of ``kind``."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        # The tokenizer doesn't treat the information separators as white space; str.split() does.
        split = [_WHITE.split(t) if _SEPARATORS.search(t) else t.split() for t in (x or "" for x in texts)]
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Add words to the known ones."""
        known, older = self.known, self.older
        parted, letters, others = [], set(), set()
        for w in words:
            if w in older:
                known[w] = older[w]
            elif self.joins and (found := _LATIN.fullmatch(w)):
                stem, marks = found[1].lower(), found[2]
                parted.append((w, stem, marks))
                letters.add(stem)
                others.add(marks)
            else:
                others.add(w)
        letters, others = list(letters.difference(known)), list(others.difference(known))
        for at in range(0, len(letters), 100):
            known.update(zip(letters[at:at + 100], self._joined(letters[at:at + 100]), strict=True))
        known.update(zip(others, self._single(others), strict=True))
        for w, stem, marks in parted:
            known[w] = known[stem] + known[marks]

    def _joined(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, encoded as one text."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        stops = ((np.flatnonzero(self.last[ids]) + 1) * self.kind.itemsize).tolist()
        if len(stops) != len(words):
            return self._single(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def _single(self, words: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class _SequenceFile:
    """Packs ids into the sequences of one file as they arrive."""

    def __init__(self, path: str, kind: np.dtype, length: int) -> None:
        self.kind, self.length, self.rest, self.tokens = kind, length, b"", 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.uint8(), length))])
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.files.create_dir(os.path.dirname(self.path), recursive=True)
        self.out = self.files.open_output_stream(self.path)
        self.writer = pa.ipc.new_file(self.out, self.schema)

    def add(self, ids: bytes) -> None:
        self.tokens += len(ids) // self.kind.itemsize
        self.rest += ids
        whole = BATCH * self.length * self.kind.itemsize
        start = 0
        while len(self.rest) - start >= whole:
            self._write(np.frombuffer(self.rest, self.kind, BATCH * self.length, start))
            start += whole
        self.rest = self.rest[start:]

    def _write(self, ids: np.ndarray, padding: int = 0) -> None:
        mask = np.ones(len(ids), np.uint8)
        mask[len(ids) - padding:] = 0
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self, documents: pa.Table) -> None:
        ids = np.frombuffer(self.rest, self.kind)
        if len(ids):
            padding = -len(ids) % self.length
            self._write(np.append(ids, np.zeros(padding, self.kind)), padding)
        self.writer.close()
        self.out.close()
        with self.files.open_output_stream(self.path + ".docs") as out, pa.ipc.new_file(out, documents.schema) as index:
            index.write_table(documents)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into sequence files under ``folder``; return the list of files.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokens never span
    white space; ``folder`` is a URI that all executors reach. A null or empty
    text is only the end id. Rows that share a doc_id follow each other by a hash
    of their text. The list has one row per file: path, tokens, and start, the ids in all files before
    it. Files of failed attempts are in no list. An empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    order = ("doc_id", F.xxhash64("text"))
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, documents = _encoder(SparkFiles.get(name)), None, []
        part = TaskContext.get().partitionId()
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                if out is None:
                    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
                    out = _SequenceFile(path, encoder.kind, length)
                first, found = out.tokens, encoder.encode(rows.column(1).to_pylist())
                out.add(end.join([*found, b""]))
                counts = [len(ids) // encoder.kind.itemsize + 1 for ids in found]
                starts = first + np.cumsum([0, *counts[:-1]])
                documents.append(pa.table({"doc_id": rows.column(0), "first": starts, "n_tokens": pa.array(counts, pa.int64())}))
        if out is not None:
            out.close(pa.concat_tables(documents))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "path": [path], "tokens": [out.tokens]})

    files = materialize(ordered.mapInArrow(written, "part bigint, path string, tokens bigint"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader over a memory map where the file system allows one."""
    files, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(inner))


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file, by its number; both are views of the file, not copies."""
    reader = _open(path)
    ids, mask = reader.get_batch(number // BATCH).columns
    return ids[number % BATCH].values.to_numpy(), mask[number % BATCH].values.to_numpy().view(bool)


def read_documents(files: DataFrame, doc_id: str = "bigint") -> DataFrame:
    """Every document of the listed files: doc_id, start among all ids, n_tokens, and a checksum of its ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers. Only one batch of a file is held at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = _open(path)
                size = BATCH * data.schema.field("ids").type.list_size
                held, values = -1, None
                documents = _open(path + ".docs")
                for k in range(documents.num_record_batches):
                    table = documents.get_batch(k)
                    sums = []
                    for at, n in zip(table.column(1).to_pylist(), table.column(2).to_pylist(), strict=True):
                        total, stop = 0, at + n
                        while at < stop:
                            if at // size != held:
                                held = at // size
                                values = data.get_batch(held).column(0).flatten().to_numpy()
                            some = values[at % size:at % size + stop - at]
                            total = zlib.crc32(some.astype("<u4"), total)
                            at += len(some)
                        sums.append(total)
                    yield pa.RecordBatch.from_arrays(
                        [table.column(0), pa.array(table.column(1).to_numpy() + start), table.column(2), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").repartition("path").mapInArrow(
        read, f"doc_id {doc_id}, start bigint, n_tokens bigint, ids_crc32 bigint")
