"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

The model file holds a byte-pair vocabulary.  Its segmentation has a Viterbi
form: the encoding of a text is the one path of pieces on which every two
neighbours are the encoding of their own concatenation, and every prefix of
that path encodes its prefix of the text.  So one forward state per prefix,
the piece that ends there, decides all longer words.  The distinct marked
words of a batch are sorted, which lays them out as a depth-first walk of a
trie, and each word goes on from the states of the prefix it shares with the
word before it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clientele.llm.common import WordIds, chunks, gather, map_batches, table, text_buffer

SPACE = "▁"  # marks a space inside pieces
#: Neighbouring pieces that a worker remembers between batches.
REMEMBERED = 400_000


class PieceModel:
    """A byte-pair SentencePiece vocabulary that encodes sorted words."""

    def __init__(self, path: str) -> None:
        own = sentencepiece.SentencePieceProcessor(model_file=path)
        count = own.get_piece_size()
        names = [own.id_to_piece(i) for i in range(count)]
        special = [own.is_control(i) or own.is_unknown(i) for i in range(count)]
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(names) if own.is_byte(i)}
        self.ids = {n: i for i, n in enumerate(names) if not special[i] and not own.is_byte(i)}
        joined = [n for n in self.ids if len(n) > 1]
        if len(self.bytes) != 256 or any("\n" in n or SPACE in n.lstrip(SPACE) for n in joined):
            # words are encoded apart, so no piece may reach over a line end or into the next marked word
            raise ValueError("the model needs byte fallback and pieces that stay inside marked words")
        self.scores = {n: own.get_score(self.ids[n]) for n in joined}
        self.openings = {n[:i] for n in joined for i in range(2, len(n) + 1)}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.word_ids = WordIds(self.encode_sorted, np.int32)
        raw = [b"" if s else bytes([int(n[3:5], 16)]) if own.is_byte(i) else n.replace(SPACE, " ").encode()
               for i, (n, s) in enumerate(zip(names, special))]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw], np.int64)
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size

    def forget(self) -> None:
        """Drops what was remembered of words and neighbours."""
        self.word_ids.forget()
        self.neighbours.clear()

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, the leftmost on a tie."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        """Whether two pieces may follow each other, or, after nothing, a piece may begin a word."""
        fits = self.neighbours.get((left, right))
        if fits is None:
            if len(self.neighbours) > REMEMBERED:
                self.neighbours.clear()
            fits = self.neighbours[left, right] = self._merge(left + right) == [*filter(None, (left, right))]
        return fits

    def encode_sorted(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Piece ids of each word; sorted words share the forward states of common prefixes."""
        words = (w.replace(" ", SPACE) for w in words)
        scores, openings, neighbours, fit = self.scores, self.openings, self.neighbours, self._fit
        before, last = "", [""]  # last[i]: the piece that ends the encoding of the first i characters
        open_ = [0]  # open_[i]: how much before i may still begin a piece
        for word in words:
            shared = min(len(before), len(word))
            while before[:shared] != word[:shared]:
                shared -= 1
            del last[shared + 1:], open_[shared + 1:]
            start = shared - open_[shared]
            for end in range(shared + 1, len(word) + 1):
                while end - start > 1 and word[start:end] not in openings:
                    start += 1
                open_.append(end - start)
                for at in range(start, end - 1):
                    piece = word[at:end]
                    if piece in scores:
                        fits = neighbours.get((last[at], piece))
                        if fits or fits is None and fit(last[at], piece):
                            break
                else:
                    piece = word[end - 1]  # also a character without a piece of its own
                last.append(piece)
            before, at, path = word, len(word), []
            while at:
                path.append(last[at])
                at -= len(last[at])
            yield tuple(chain.from_iterable(
                (self.ids[p],) if p in self.ids else map(self.bytes.__getitem__, p.encode()) for p in reversed(path)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one more entry at the end)."""
        marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, ends = text_buffer(marked)
        line_end = data == 10
        begins = ((data == 32) | line_end)
        begins[1:] &= (data[1:] != data[:-1]) | line_end[1:]
        begins[1:] |= line_end[:-1]
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(begins)
        ids, sizes = self.word_ids(data, starts, np.r_[starts[1:], len(data)])
        return ids, np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts behind ``ids``, and where each starts."""
        data = gather(self.raw, self.raw_start, self.raw_size, ids)
        ends = np.r_[0, np.cumsum(self.raw_size[ids])][starts]
        full = np.flatnonzero(np.diff(ends))
        keep = np.ones(len(data), bool)
        keep[ends[full]] = data[ends[full]] != 32  # the mark put before each text
        return data[keep], np.r_[0, np.cumsum(keep)][ends]


@functools.cache
def load(path: str) -> PieceModel:
    return PieceModel(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        text = batch.column("text")
        ids, starts = load(path).encode(text.fill_null(""))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids), mask=text.is_null())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "piece_ids"])
    load(path).forget()


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("piece_ids")
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for a, b in _parts(sizes):
            part = lists.slice(a, b - a)
            ids = part.flatten().to_numpy(zero_copy_only=False)
            data, ends = load(path).decode(ids, np.r_[0, np.cumsum(sizes[a:b], dtype=np.int64)])
            raw = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends.astype(np.int32)),
                                                             pa.py_buffer(data)])
            text = pc.if_else(part.is_valid(), raw, None).cast(pa.string())
            rows = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*rows.columns, text], [*rows.schema.names, "decoded"])


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) beside their other columns.

    Ids equal those of the sentencepiece library.  Null texts give null, empty
    texts an empty array.  ``model`` is a path that every executor can read.
    A column ``piece_ids`` that ``docs`` has already is replaced.
    """
    docs, path = docs.drop("piece_ids"), model or default_model()
    return map_batches(docs, lambda batches: _encoded(batches, path),
                       docs.select("*").schema.add("piece_ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text behind ``piece_ids``, in place of any before; null ids give null."""
    encoded, path = encoded.drop("decoded"), model or default_model()
    return map_batches(encoded, lambda batches: _decoded(batches, path),
                       encoded.select("*").schema.add("decoded", "string"))


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded`` in place of ``text``, both made in one pass."""
    docs, path = docs.drop("piece_ids", "decoded"), model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded((b.drop_columns(["text"]) for b in _encoded(batches, path)), path)

    return map_batches(docs, run, docs.drop("text").schema.add("piece_ids", T.ArrayType(T.IntegerType()))
                       .add("decoded", "string"))


def _parts(sizes: np.ndarray, limit: int = 1 << 20) -> list[tuple[int, int]]:
    """Row ranges of about ``limit`` ids each."""
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return list(zip(cuts, cuts[1:])) if len(sizes) else []


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with the text they decode to."""
    return encode_and_decode(table(spark, tables_dir, "documents").select("doc_id", "text"))
