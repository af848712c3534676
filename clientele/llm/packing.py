"""Packs documents into as few training sequences of a fixed length as it can.

Documents of the same length can stand for each other, so a packing is planned
on the lengths alone: a plan says how many sequences hold which lengths.  Its
size depends on the sequence length, not on the number of documents.  Plans
are improved by a grouping genetic algorithm: a child takes whole well-filled
sequences from one parent, keeps those of the other that need no document
twice, and puts the displaced documents where they fit best.  Tasks evolve
plans apart, as islands, and pass their best ones on.  The documents are then
dealt to the places of the plan by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.common import chunks, map_batches, run_starts, stored, table
from clientele.llm.token_files import load

#: Tokens in a sequence.
LIMIT = 4096
#: Islands, plans on each, children for each plan and epoch, and epochs without a gain after which the search ends.
ISLANDS, PLANS, CHILDREN, PATIENCE = 6, 6, 4, 2

PIECES = "piece int, start long, length long, ids_crc32 long, part int, nth long"

#: How many times a sequence with certain contents is used: ((length, documents of it), ...), times.
Group = tuple[tuple[tuple[int, int], ...], int]


def _filled(runs: tuple[tuple[int, int], ...]) -> int:
    return sum(length * n for length, n in runs)


def best_fit(documents: dict[int, int], groups: list[Group], limit: int) -> list[Group]:
    """Adds ``documents`` (how many of each length), longest first, each where the least room is left over."""
    rooms: dict[int, list[Group]] = {}
    for runs, times in groups:
        rooms.setdefault(limit - _filled(runs), []).append((runs, times))
    sizes = sorted(rooms)

    def put(room: int, runs: tuple[tuple[int, int], ...], times: int) -> None:
        if times:
            if room not in rooms:
                rooms[room] = []
                insort(sizes, room)
            rooms[room].append((runs, times))

    for length in sorted(documents, reverse=True):
        left, at = documents[length], bisect_left(sizes, length)
        while left:
            if at < len(sizes):
                room = sizes[at]
                runs, times = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sizes[at]
            else:
                room, runs, times = limit, (), left
            each = room // length  # the room left by one document is again the tightest for the next
            full = min(times, left // each)
            rest = left - full * each if full < times else 0
            put(room - each * length, (*runs, (length, each)), full)
            if rest:
                put(room - rest * length, (*runs, (length, rest)), 1)
            if runs:
                put(room, runs, times - full - (rest > 0))
            left -= full * each + rest
            at = bisect_left(sizes, length)
    return [group for held in rooms.values() for group in held]


def exchange(free: dict[int, int], groups: list[Group], limit: int) -> list[Group]:
    """Puts longer ``free`` documents in place of one or two shorter ones where that fills a sequence better.

    The shorter ones become free; they are easier to place.
    """
    lengths, result = sorted(free), []
    for runs, times in groups:
        room = limit - _filled(runs)
        held = [length for length, n in runs for _ in range(min(n, 2))]
        best = (0, (), 0)
        for out in chain(((a,) for a in held), combinations(held, 2)) if room else ():
            size = sum(out)
            at = bisect_right(lengths, size + room) - 1
            if at >= 0 and lengths[at] - size > best[0]:
                best = lengths[at] - size, out, lengths[at]
        gained, out, new = best
        moved = min(times, free[new]) if gained else 0
        if moved:
            inside = Counter(dict(runs))
            inside.subtract(out)
            inside[new] += 1
            result.append((tuple((length, n) for length, n in inside.items() if n), moved))
            free[new] -= moved
            for length in out:
                if not free.get(length):
                    insort(lengths, length)
                free[length] = free.get(length, 0) + moved
            if not free[new]:
                del free[new], lengths[bisect_left(lengths, new)]
        if times > moved:
            result.append((runs, times - moved))
    return result


def sequences_in(plan: list[Group]) -> int:
    return sum(times for _, times in plan)


def _merit(plan: list[Group]) -> tuple[int, int]:
    """Fewer sequences are better, then fuller ones beside emptier ones."""
    return -sequences_in(plan), sum(_filled(runs) ** 2 * times for runs, times in plan)


def cross(one: list[Group], other: list[Group], documents: dict[int, int], limit: int, rng: random.Random) -> list[Group]:
    """A child with well-filled sequences of ``other`` and those of ``one`` that hold none of their documents."""
    left, child = dict(documents), []
    # below this a sequence is taken apart; more than a tenth of all places would be too many to fill anew
    well = sorted(_filled(runs) for runs, _ in one)[int(len(one) * rng.random() * 0.1)]

    def take(groups: list[Group], chance: float) -> None:
        for runs, times in groups:
            if _filled(runs) >= well and rng.random() < chance:
                times = min(times, *(left[length] // n for length, n in runs))
                if times:
                    child.append((runs, times))
                    for length, n in runs:
                        left[length] -= n * times

    take(other, rng.random())
    take(one, 0.98)
    free = {length: n for length, n in left.items() if n}
    for _ in range(3):
        rng.shuffle(child)
        child = exchange(free, child, limit)
    return best_fit(free, child, limit)


def fewest(documents: dict[int, int], limit: int) -> int:
    """No packing takes fewer sequences: long documents need one each, and the rest its room."""
    count = np.zeros(limit + 1, np.int64)
    count[list(documents)] = list(documents.values())
    number, size = np.cumsum(count), np.cumsum(count * np.arange(limit + 1))
    half, small = limit // 2, np.arange(limit // 2 + 1)  # documents below ``small`` are left out
    alone = number[limit] - number[limit - small]
    large, large_size = number[limit - small] - number[half], size[limit - small] - size[half]
    middle = size[half] - np.r_[0, size][small]
    return int((alone + large + np.maximum(0, -(-(middle - (large * limit - large_size)) // limit))).max())


def _evolve(plans: list[list[Group]], documents: dict[int, int], limit: int, seed: int) -> list[list[Group]]:
    """One epoch on an island: the best of parents and children live on."""
    rng = random.Random(seed)
    plans = plans + [cross(plans[0], plans[-1], documents, limit, rng) for _ in range(PLANS - len(plans))]
    for _ in range(CHILDREN):
        plans += [cross(*rng.sample(plans[:PLANS], 2), documents, limit, rng) for _ in range(PLANS)]
        plans = sorted(plans, key=_merit, reverse=True)[:PLANS]
    return plans


def plan(spark: SparkSession, documents: dict[int, int], limit: int) -> list[Group]:
    """A packing of ``documents`` (how many of each length) with few sequences.

    The search starts from the best-fit packing and ends when no packing can
    have fewer sequences, or when epochs bring no gain.  Each island is one
    task; between epochs its best plan moves on to the next island.
    """
    first = best_fit(documents, [], limit)
    islands, stale, best = [[first]] * ISLANDS, 0, first
    while sequences_in(best) > fewest(documents, limit) and stale < PATIENCE:
        seed = random.Random(str(_merit(best))).getrandbits(32)

        def run(batches: Iterator[pa.RecordBatch], islands=islands, seed=seed) -> Iterator[pa.RecordBatch]:
            for i in chain.from_iterable(b.column("id").to_pylist() for b in batches):
                plans = json.dumps(_evolve(islands[i], documents, limit, seed + i))
                yield pa.RecordBatch.from_pydict({"id": [i], "plans": [plans]})

        rows = map_batches(spark.range(0, ISLANDS, 1, ISLANDS), run, "id long, plans string").collect()
        evolved = [[[(tuple(map(tuple, runs)), times) for runs, times in one] for one in json.loads(row.plans)]
                   for row in sorted(rows)]
        islands = [[before[0], *own[:PLANS - 1]] for before, own in zip(evolved[-1:] + evolved[:-1], evolved)]
        leader = max((own[0] for own in evolved), key=_merit)
        stale = 0 if sequences_in(leader) < sequences_in(best) else stale + 1
        best = max(best, leader, key=_merit)
    return best


def cut(docs: DataFrame, tokenizer: str, end_id: int, limit: int = LIMIT, keep_ids: bool = False) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``), each document closed by ``end_id``.

    Only documents of more than ``limit`` tokens are cut; all their pieces but
    the last are full.  ``nth`` counts the pieces of equal length within a
    ``part`` of the table.  With ``keep_ids`` the token ids are a column too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, seen = load(tokenizer), TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in chunks(batches, "text"):
            ids, starts = own.encode(batch.column("text").fill_null(""), end_id)
            ids = ids.astype("<u4")
            pieces = -(-np.diff(starts) // limit)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = starts[doc] + piece * limit
            length = np.minimum(starts[doc + 1] - begin, limit)
            order = np.argsort(length, kind="stable")
            first = run_starts(length[order])
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(first, np.diff(np.r_[first, len(doc)])) + seen[length[order]]
            seen += np.bincount(length, minlength=limit + 1)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                       pa.array(piece * limit), pa.array(length), pa.array(sums, pa.int64()),
                       pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.r_[begin, len(ids)], pa.int32()),
                                                        pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        own.word_ids.forget()

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(PIECES)])
    if keep_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return map_batches(docs.select("doc_id", "text"), run, schema)


def place(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in place of ``part`` and ``nth``; sequences have no gaps."""
    counts = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    documents = dict(map(tuple, counts.groupBy("length").agg(F.sum("count")).collect()))  # at most a row for each length
    used, sequence, rows = Counter(), 0, []
    for runs, times in plan(pieces.sparkSession, documents, limit):
        offset = 0
        for length, each in runs:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    places = np.array(sorted(rows), np.int64).reshape(-1, 5)
    names = [*(c for c in pieces.columns if c not in ("part", "nth")), "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "nth"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, length << 48 | nth, "right") - 1].T
            there, turn = np.divmod(nth - first, np.maximum(each, 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:-2]), pa.array(sequence + there),
                 pa.array(offset + turn * length)], names)

    ranked = pieces.join(bases, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("base"))
    return map_batches(ranked.select(*pieces.columns), run, T.StructType(
        [pieces.schema[c] for c in names[:-2]]).add("sequence_id", "long").add("offset", "long"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, limit: int = LIMIT, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document of ``docs`` (``doc_id``, ``text``) lies in sequences of ``limit`` tokens.

    Null texts count as empty: they hold the end id alone.  Equal rows are
    packed each for itself, and rows without an id keep a null one.
    """
    return place(stored(cut(docs, tokenizer, end_id, limit, keep_ids), "pieces"), limit)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence of a packing with ``ids``, ready for training."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, tables_dir, "documents"), tokenizer, end_id=1)
