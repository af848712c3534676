"""Removal of byte strings that already stand in an earlier document, by hashes and suffix ranks.

Every ``width``-byte string of a document is judged.  Strings are dealt to
shards by their content: of the short words inside a string, the one with the
smallest hash decides, so equal strings always meet in one shard, whichever
documents they stand in, and neighbouring strings mostly travel together as
one run of text.  A task sends each run once, for its earliest document; later
documents of the same task are decided on the spot.  That keeps passages which
a large part of the corpus shares as small as any other.  Where a frequent word
would bring too much text to one shard, its strings are dealt one by one, by
all of their bytes.

A shard drops runs it has met in an earlier document, then finds candidates in
what is left by hashing every string and sorting the hashes.  Only runs with a
candidate have their suffixes sorted, by prefix doubling; strings are equal if
they share a rank by their first ``width`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import chunks, map_batches, random_odd, run_starts, table, text_buffer

#: Bytes of the short words whose hashes deal strings to shards.
WORD = 8
#: Bytes of document text behind one shard; its runs take about three times as much.
SHARD_BYTES = 2 << 20
#: Bytes of text whose equal runs a task sends once.
CHUNK_BYTES = 8 << 20
#: Bytes of runs that one word may bring to a shard; estimated from about ``SAMPLE_BYTES`` of text.
HEAVY_BYTES = 32 << 20
SAMPLE_BYTES = 16 << 20
#: Bytes that one numpy step works on.
BLOCK = 1 << 18

RUNS = "shard int, docs binary, texts binary, starts binary, sizes binary, runs binary"
FOUND = "doc_id long, version int, span long"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


def _runs(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one decider: first string, count of strings, text, decider.

    The decider of a string is the smallest hash of a word inside it.
    """
    firsts = ends[:-1][np.diff(ends) >= width]
    if not len(firsts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint32),)
    starts, deciders, count, before = [], [], len(data) - width + 1, np.zeros(1, np.uint32)
    for a in range(0, count, BLOCK):  # blocks stay in the processor's cache
        least = ((_words(data[a:a + BLOCK + width - 1]) * random_odd(1)[0]) >> np.uint64(32)).astype(np.uint32)
        least *= np.uint32(0x9E3779B1)
        span, want = 1, width - WORD + 1
        while span < want:
            step = min(span, want - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        new = least != np.r_[before, least[:-1]]
        new[firsts[slice(*np.searchsorted(firsts, (a, a + BLOCK)))] - a] = True
        starts.append(np.flatnonzero(new) + a)
        deciders.append(least[new])
        before = least[-1:]
    starts, decider = np.concatenate(starts), np.concatenate(deciders)
    text = np.searchsorted(ends, starts, "right") - 1
    stop = np.minimum(np.r_[starts[1:], count], ends[text + 1] - width + 1)
    keep = stop > starts
    return starts[keep], (stop - starts)[keep], text[keep], decider[keep]


def _prints(data: np.ndarray, width: int, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the strings that start at ``at``."""
    words = _words(data)
    own = np.zeros(len(words[:len(data) - width + 1][at]), np.uint64)
    for offset, factor in zip([*range(0, width - WORD, WORD), width - WORD], random_odd(width // WORD + 1)):
        own += words[offset:][at] * factor
        own ^= own >> np.uint64(29)
    return own


def _split(data: np.ndarray, width: int, runs: tuple[np.ndarray, ...], heavy: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs, those with a ``heavy`` decider cut into single strings that their own hashes deal."""
    starts, counts, text, decider = runs
    cut = np.isin(decider, heavy)
    if not cut.any():
        return runs
    count = counts[cut]
    at = np.repeat(starts[cut] - np.cumsum(count) + count, count) + np.arange(count.sum())
    own = (_prints(data, width, at) >> np.uint64(32)).astype(np.uint32)
    starts = np.r_[starts[~cut], at]
    order = np.argsort(starts, kind="stable")
    return (starts[order], np.r_[counts[~cut], np.ones_like(at)][order],
            np.r_[text[~cut], np.repeat(text[cut], count)][order], np.r_[decider[~cut], own][order])


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts in order of id with their bytes; a very long text comes in overlapping pieces."""
    for batch in chunks(batches, "text", CHUNK_BYTES):
        order = pc.sort_indices(batch.column("doc_id"))
        batch = batch.take(order)
        ids, version = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        data, ends = text_buffer(batch.column("text"))
        if len(data) <= CHUNK_BYTES * 3 // 2:  # then a joined span fits its 24 bits
            yield ids, version, np.zeros(len(ids), np.int64), data, ends
            continue
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            for at in range(a, max(a + 1, b - width + 1), CHUNK_BYTES):
                part = data[at:min(b, at + CHUNK_BYTES + width - 1)]
                yield ids[i:i + 1], version[i:i + 1], np.array([at - a]), part, np.array([0, len(part)])


def _first_owners(runs: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each run, given in order of owner, the first owner of an equal run."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, runs, owners.tolist()), np.int64, len(runs))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A start and a length as one long: runs are shorter than 2**24 bytes, texts than 2**39."""
    return (starts << 24) | sizes


def _merged(ids: np.ndarray, version: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Removed spans, those that touch or overlap in one text joined."""
    order = np.lexsort((starts, version, ids))
    ids, version, starts, stops = ids[order], version[order], starts[order], (starts + sizes)[order]
    if len(ids):
        text = np.cumsum(np.r_[False, (ids[1:] != ids[:-1]) | (version[1:] != version[:-1])])
        far = np.int64(1) << 40
        reach = np.maximum.accumulate(stops + text * far)
        part = np.cumsum(np.r_[False, (starts + text * far)[1:] > reach[:-1]])
        # a joined span must fit its 24 bits; longer ones are cut where a new run starts
        part = part * (1 << 20) + (starts - starts[run_starts(part)][part]) // (1 << 22)
        first = run_starts(part)
        last = np.r_[first[1:], len(part)] - 1
        ids, version, stops = ids[first], version[first], (reach - text * far)[last]
        starts = starts[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(version.astype(np.int32)), pa.array(_spans(starts, stops - starts))],
        ["doc_id", "version", "span"])


def _weigh(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, data, ends in _pieces(batches, width):
            starts, counts, _, decider = _runs(data, ends, width)
            raw, sizes = data.tobytes(), counts + width - 1
            runs = [raw[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
            place = np.arange(len(runs))
            once = _first_owners(runs, place) == place  # equal runs are sent once
            word, number = np.unique(decider[once], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.astype(np.int64)), pa.array(np.bincount(number, sizes[once], len(word)))],
                ["decider", "size"])
    return run


def _heavy(texts: DataFrame, total: int, width: int) -> np.ndarray:
    """Deciders whose runs would take more than ``HEAVY_BYTES``."""
    if total * width <= HEAVY_BYTES:  # even with one string in each run
        return np.zeros(0, np.uint32)
    share = min(1.0, SAMPLE_BYTES / total)
    sizes = map_batches(texts.sample(share, seed=7), _weigh(width), "decider long, size double")
    heavy = sizes.groupBy("decider").agg(F.sum("size").alias("size")).where(F.col("size") > HEAVY_BYTES * share)
    return np.array([r.decider for r in heavy.select("decider").collect()], np.uint32)


def _deal(width: int, shards: int, heavy: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for ids, version, offset, data, ends in _pieces(batches, width):
            starts, counts, text, decider = _split(data, width, _runs(data, ends, width), heavy)
            if not len(starts):
                continue
            raw = data.tobytes()
            sizes = counts + width - 1
            runs = [raw[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
            owner, at = ids[text], starts - ends[text] + offset[text]
            known = _first_owners(runs, owner) != owner
            shard = ((decider.astype(np.uint64) * random_odd(2)[1]) >> np.uint64(33)) % np.uint64(shards)
            shard = shard.astype(np.int32)
            done = _merged(owner[known], version[text[known]], at[known], sizes[known])
            yield _row(pack, int(shard[0]), done.column(0).to_numpy(), done.column(1).to_numpy(),
                       done.column(2).to_numpy(), np.zeros(0, np.uint32), b"")
            send = np.flatnonzero(~known)
            send = send[np.argsort(shard[send], kind="stable")]
            firsts = run_starts(shard[send])
            for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(send)]):
                rows = send[a:b]
                yield _row(pack, int(shard[rows[0]]), owner[rows], version[text[rows]], at[rows],
                           sizes[rows].astype(np.uint32), b"".join([runs[i] for i in rows.tolist()]))
    return run


def _row(pack, shard: int, ids, version, starts, sizes, runs: bytes) -> pa.RecordBatch:
    """Runs for one shard; rows without sizes carry spans already decided."""
    columns = [ids.astype(np.int64), version.astype(np.int16), starts.astype(np.int64), sizes]
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), *(pa.array([pack(c.tobytes())], pa.binary()) for c in columns),
         pa.array([pack(runs)], pa.binary())], ["shard", "docs", "texts", "starts", "sizes", "runs"])


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of each suffix by its first ``width`` bytes; equal ranks share that prefix.

    Larsson and Sadakane's refinement: suffixes ranked by ``h`` bytes are
    ranked by ``2h`` through the rank of the suffix ``h`` further on, and only
    those not yet alone in their rank are sorted again.
    """
    padded = np.r_[data, np.zeros(WORD - 1, np.uint8)]
    _, rank = np.unique(_words(padded).byteswap(), return_inverse=True)
    n, h = len(data), WORD
    while h < width and n:
        step = min(h, width - h)
        size = np.bincount(rank)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            break
        after = np.where(open_ + step < n, rank[np.minimum(open_ + step, n - 1)] + 1, 0)
        pairs, order = np.unique(rank[open_] * np.int64(n + 2) + after, return_inverse=True)
        first = np.concatenate([[0], np.cumsum(size)])[:-1]  # ranks become positions, which leaves room to split
        group = pairs // (n + 2)
        within = np.arange(len(pairs)) - np.searchsorted(group, group, "left")
        rank = first[rank]
        rank[open_] = (first[group] + within)[order]
        _, rank = np.unique(rank, return_inverse=True)
        h += step
    return rank


def _shared(runs: list[bytes], owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings inside different runs that an earlier owner also has: run and position in it."""
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    count = sizes - width + 1
    firsts = np.cumsum(count) - count  # number of each run's first string
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    prints = np.empty(int(count.sum()), np.uint64)
    part = np.cumsum(sizes) // BLOCK
    for a, b in zip(heads := run_starts(part).tolist(), [*heads[1:], len(runs)]):
        data = np.frombuffer(b"".join(runs[a:b]), np.uint8)
        own = _prints(data, width, slice(len(data) - width + 1))
        begins = np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b] - firsts[a:b] + firsts[a], count[a:b])
        prints[firsts[a]:firsts[a] + len(begins)] = own[begins + np.arange(len(begins))]
    # a string's number takes the low bits of its hash, so one plain sort brings equal strings together
    bits = np.uint64(len(prints).bit_length())
    prints >>= bits
    prints <<= bits
    prints |= np.arange(len(prints), dtype=np.uint64)
    prints.sort()
    same = np.flatnonzero((prints[1:] ^ prints[:-1]) >> bits == 0)
    number = np.union1d(prints[same], prints[same + 1]) & ((np.uint64(1) << bits) - np.uint64(1))
    number = np.sort(number.astype(np.int64))
    if not len(number):
        return none
    run = np.searchsorted(firsts, number, "right") - 1
    at = number - firsts[run]
    # only runs that may share a string are sorted
    picked, run = np.unique(run, return_inverse=True)
    part = np.frombuffer(b"".join([runs[i] for i in picked.tolist()]), np.uint8)
    begins = np.cumsum(sizes[picked]) - sizes[picked]
    rank = suffix_ranks(part, width)[begins[run] + at]
    least = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, rank, owner[picked][run])
    late = least[rank] < owner[picked][run]
    return picked[run[late]], at[late]


def _judge(width: int):
    def run(shard: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        columns: list[list[np.ndarray]] = [[], [], [], []]
        runs: list[bytes] = []
        out = []
        for row in shard.to_pylist():
            ids, version, starts, sizes = (np.frombuffer(unpack(row[c]), t) for c, t in (
                ("docs", np.int64), ("texts", np.int16), ("starts", np.int64), ("sizes", np.uint32)))
            if not len(sizes):
                out.append(pa.RecordBatch.from_arrays([pa.array(ids), pa.array(version.astype(np.int32)),
                                                       pa.array(starts)], ["doc_id", "version", "span"]))
                continue
            raw, stops = unpack(row["runs"]), np.cumsum(sizes, dtype=np.int64)
            runs += [raw[a:b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]
            for column, values in zip(columns, (ids, version, starts, sizes.astype(np.int64))):
                column.append(values)
        if runs:
            ids, version, starts, sizes = map(np.concatenate, columns)
            order = np.argsort(ids, kind="stable")
            ids, version, starts, sizes = (x[order] for x in (ids, version, starts, sizes))
            runs = [runs[i] for i in order.tolist()]
            first = _first_owners(runs, ids)
            late = first != ids
            out.append(_merged(ids[late], version[late], starts[late], sizes[late]))
            # what is left: the runs of their first owner, each text once
            number: dict[bytes, int] = {}
            left = np.flatnonzero(~late)
            text = np.fromiter((number.setdefault(runs[i], len(number)) for i in left.tolist()), np.int64, len(left))
            owner = np.zeros(len(number), np.int64)
            owner[text] = ids[left]
            which, at = _shared(list(number), owner, width)
            if len(which):
                # strings of one run that touch become one span, then every place of the run gets them
                new = np.r_[True, (which[1:] != which[:-1]) | (at[1:] != at[:-1] + 1)]
                heads = np.flatnonzero(new)
                spans = np.diff(np.r_[heads, len(at)]) + width - 1
                which, at = which[heads], at[heads]
                low, high = np.searchsorted(which, text, "left"), np.searchsorted(which, text, "right")
                count = high - low
                place = np.repeat(left, count)
                hit = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                out.append(_merged(ids[place], version[place], starts[place] + at[hit], spans[hit]))
        return pa.Table.from_batches(out)
    return run


def _version(text: Column) -> Column:
    """Tells apart texts that share an id."""
    return F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("int")


def repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Spans of each text covered by ``width``-byte strings of a smaller ``doc_id``.

    Returns ``doc_id``, ``version`` and ``spans``, an array of longs that hold
    ``start << 24 | length`` in bytes; spans may overlap.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), _version(F.col("text")).alias("version"),
        F.col("text").cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, total // SHARD_BYTES)
    deal = _deal(width, shards, _heavy(texts, total, width))
    found = map_batches(texts, deal, RUNS).groupBy("shard").applyInArrow(_judge(width), FOUND)
    return found.groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "_text"):
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("_text"), batch.column("_spans")):
            raw = text.as_py() or b""
            parts, at, gone, count = [], 0, 0, 0
            if spans.is_valid:
                packed = np.sort(spans.values.to_numpy())
                starts, stops = packed >> 24, np.maximum.accumulate((packed >> 24) + (packed & 0xFFFFFF))
                heads = np.flatnonzero(np.r_[True, starts[1:] > stops[:-1]])
                for a, b in zip(starts[heads].tolist(), stops[np.r_[heads[1:], len(stops)] - 1].tolist()):
                    parts.append(raw[at:a])
                    at, gone, count = b, gone + b - a, count + 1
            left = b"".join([*parts, raw[at:]])
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and count else left)
            removed.append(gone)
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64())], ["_row", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, width: int = 50, whole_characters: bool = False) -> DataFrame:
    """``docs`` without the bytes of strings that an earlier document has.

    ``text`` gives way to ``kept`` (the remaining bytes, without those of
    characters cut in two if ``whole_characters``), ``n_removed`` and
    ``n_spans`` (maximal removed runs), which replace columns of these names;
    other columns stay.  Null texts count as empty.  Rows with one ``doc_id`` are
    one document: they are judged alike and never against each other.  Rows
    without an id, and texts shorter than ``width`` bytes, stay whole.
    """
    spans = repeated_spans(docs, width).toDF("_id", "_version", "_spans")
    added = ("kept", "n_removed", "n_spans")
    # other columns travel as one, so none of them can clash with those added here
    texts = docs.select(F.struct(*[c for c in docs.columns if c not in ("text", *added)]).alias("_row"),
                        F.col("text").cast("binary").alias("_text"), _version(F.col("text")).alias("_own"))
    joined = texts.join(spans, (F.col("_row.doc_id") == F.col("_id")) & (F.col("_own") == F.col("_version")), "left")
    joined = joined.select("_row", "_text", "_spans")
    done = map_batches(joined, lambda batches: _cut(batches, whole_characters), joined.select("_row").schema
                       .add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
    return done.select("_row.*", *added)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when strings of 50 bytes stay only where they stood first."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    done = remove_repeats(docs, width=50)
    return done.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

