"""Token files: flat unsigned integers with 64-bit document offsets, ready to be memory-mapped.

A folder holds three files for each part: ``.ids`` (token ids as little-endian
unsigned 16-bit integers, or 32-bit for larger vocabularies), ``.starts``
(where each document begins in it, and its end, as 64-bit integers) and
``.docs`` (document ids as 64-bit integers).  Parts follow each other in
order of document id; the base of a part is the sum of the tokens before it.
A part is closed at a fixed size, so reading one takes the same memory however
large the corpus is; only a single document may make it larger.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from clientele.llm.common import WordIds, chunks, map_batches, table, text_buffer
from clientele.session import new_work_dir

PARTS = "task int, part int, path string, documents long, tokens long, width int"

#: Tokens at which a part is closed: 128 MB of 16-bit ids.
PART_TOKENS = 1 << 26


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """A tokenizer that drops white space, so words between spaces encode apart and only once."""

    def __init__(self, path: str) -> None:
        self.own = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.own.get_vocab_size() <= 1 << 16 else np.uint32
        self.merges, self.letters = self.own.model, _byte_letters()
        self.marks = {m: self._ids(m) for m in ".,"}
        self.word_ids = WordIds(lambda words: map(self.word, words), self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self.own.encode(text, add_special_tokens=False).ids

    def word(self, word: str) -> list[int]:
        """Ids of one word; a word of plain letters goes straight to the merges, as its other steps change nothing."""
        mark = self.marks.get(word[-1])
        core = word[:-1] if mark else word
        if core.isascii():
            if not core.isalpha():
                return self._ids(word)
            core = core.lower()
        elif core.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core) and core.lower().isalpha():
            core = core.lower().encode().decode("latin-1").translate(self.letters)  # "İ" becomes a letter and a mark
        else:
            return self._ids(word)
        return [t.id for t in self.merges.tokenize(core)] + (mark or [])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and where each text starts."""
        data, ends = text_buffer(texts)
        inside, border = (data != 32) & (data != 10), np.zeros(len(data) + 1, bool)
        border[ends] = True
        starts = np.flatnonzero(inside & (border[:-1] | np.r_[True, ~inside[:-1]][:len(data)]))
        stops = np.flatnonzero(inside & (border[1:] | np.r_[~inside[1:], True][:len(data)])) + 1
        ids, sizes = self.word_ids(data, starts, stops)
        at = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, ends)]
        return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


@functools.cache
def load(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share out the cores
    return WordTokenizer(path)


def _write_part(batches: Iterator[pa.RecordBatch], path: str, own: WordTokenizer, end_id: int,
                limit: int) -> tuple[int, int]:
    """Writes the next documents to the files of one part, up to ``limit`` tokens; returns documents and tokens."""
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(at))
    documents = total = 0
    with (store.open_output_stream(f"{at}.ids") as ids_out, store.open_output_stream(f"{at}.starts") as starts_out,
          store.open_output_stream(f"{at}.docs") as docs_out):
        for batch in batches:
            ids, starts = own.encode(batch.column("text").fill_null(""), end_id)
            ids_out.write(ids.tobytes())
            starts_out.write((starts[:-1] + total).astype("<i8").tobytes())
            docs_out.write(batch.column("doc_id").fill_null(-1).to_numpy().astype("<i8").tobytes())
            total, documents = total + len(ids), documents + batch.num_rows
            if total >= limit:
                break
        starts_out.write(np.array([total], "<i8").tobytes())
    return documents, total


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Writes the token files of ``docs`` (``doc_id``, ``text``) below ``folder``; returns a row for each part.

    Null texts count as empty: they hold the end id alone.  Rows without an id
    come first, under id -1.  A task that runs twice writes its files under
    another name, and only the files of the run that counted are listed.
    An empty table has no parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own, name = TaskContext.get().partitionId(), load(tokenizer), uuid.uuid4().hex[:8]
        left = chunks(batches, "text", 1 << 20)
        for part in count():
            first = next(left, None)
            if first is None:
                break
            path = f"{folder}/{task:06d}-{part:04d}-{name}"
            documents, tokens = _write_part(chain([first], left), path, own, end_id, part_tokens)
            yield pa.RecordBatch.from_pylist(
                [{"task": task, "part": part, "path": path, "documents": documents, "tokens": tokens,
                  "width": own.dtype().itemsize}],
                schema=pa.schema([("task", pa.int32()), ("part", pa.int32()), ("path", pa.string()),
                                  ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))
        own.word_ids.forget()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = sorted(map_batches(ordered, run, PARTS).collect())  # one row for each part, not for each document
    bases = accumulate((p.tokens for p in parts), initial=0)
    rows = [(*p, base) for p, base in zip(parts, bases)]
    return docs.sparkSession.createDataFrame(rows, PARTS + ", base long")


def _open(path: str) -> pa.Buffer:
    """The file mapped into memory where the store is a local or mounted one, else its bytes."""
    store, at = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(at).read_buffer() if os.path.getsize(at) else pa.py_buffer(b"")
    with store.open_input_file(at) as file:
        return file.read_buffer()


def read(parts: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` among all tokens, ``n_tokens`` and their CRC-32.

    The checksum is taken over 32-bit ids, whatever width the files have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            ids = np.frombuffer(_open(row["path"] + ".ids"), f"<u{row['width']}")
            starts = np.frombuffer(_open(row["path"] + ".starts"), "<i8")
            docs = np.frombuffer(_open(row["path"] + ".docs"), "<i8")
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(starts[:-1] + row["base"]), pa.array(np.diff(starts)),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # a part for each task; every part holds tokens, so no two have the same base
    return map_batches(parts.repartitionByRange(max(1, parts.count()), "base"),
                       run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_work_dir(spark, "tokens")
    return read(write(table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2))
