"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientele.llm import (decontamination, embedding_dedup, language, main_text, pieces, quality, repeats, simhash,
                           token_files, warc)
from clientele.session import new_work_dir
from tests.conftest import sf_dir

DOC = "doc_id long, text string, kept string, row int"  # two columns whose names operators use themselves


def made_up_docs() -> list[tuple]:
    rng = random.Random(3)
    words = "the of river stone Letter green 12 walk over x é ß 你好 don't".split()
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long_ = say(30), say(20_000)
    texts = [shared, say(40) + "\n" + shared, shared + " " + say(25), None, "", " ", "a", "a" * 400, long_, long_,
             say(50) + shared + say(5), "b" + "a" * 200, "\n\n", shared, "one two"]
    return [(i * 3, t, "own", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOC).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def roots(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}
    for i in sorted(ids):  # smallest ids first: each claims everything it reaches
        if root[i] == i:
            todo = [i]
            while todo:
                at = todo.pop()
                for j in ids:
                    if root[j] == j and j > i and linked(at, j):
                        root[j] = i
                        todo.append(j)
    return root


@pytest.mark.parametrize("heavy_bytes", [repeats.HEAVY_BYTES, 2000, 0])
def test_repeats_equal_brute_force(docs, no_docs, monkeypatch, heavy_bytes):
    monkeypatch.setattr(repeats, "HEAVY_BYTES", heavy_bytes)
    owner, want = {}, {}
    for i, text, *_ in made_up_docs():
        raw = (text or "").encode()
        hit = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if owner.setdefault(raw[a:a + 50], i) < i:
                hit[a:a + 50] = b"\1" * 50
        spans = sum(h and not (a and hit[a - 1]) for a, h in enumerate(hit))
        want[i] = bytes(c for c, h in zip(raw, hit) if not h), sum(hit), spans
    done = repeats.remove_repeats(docs)
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in done.collect()} == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_frequent_word_does_not_fill_one_shard(spark, monkeypatch):
    rng = np.random.default_rng(5)
    letters = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    data = letters(100_000)
    starts, counts, _, decider = repeats._runs(np.frombuffer(data, np.uint8), np.array([0, len(data)]), 50)
    at = int((starts + counts)[decider.argmin()]) - 1  # the last string of a run starts with its decider
    texts = [(letters(50) + data[at:at + 8] + letters(50)).decode() for _ in range(1000)]
    docs = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id long, version int, text string")
    monkeypatch.setattr(repeats, "HEAVY_BYTES", 20_000)
    heavy = repeats._heavy(docs, 108_000, 50)
    assert heavy.tolist() == [decider.min()]
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "version": 0, "text": t} for i, t in enumerate(texts)])
    largest = lambda heavy: max(sum(len(r.column("runs")[0].as_py()) for r in rows) for rows in by_shard(heavy).values())

    def by_shard(heavy):
        found = {}
        for row in repeats._deal(50, 50, heavy)(iter([batch])):
            found.setdefault(row.column("shard")[0].as_py(), []).append(row)
        return found

    assert largest(heavy) < largest(heavy[:0]) / 2


def test_cut_characters_are_dropped_whole(spark):
    # the repeated 51 bytes end inside the last character, which the texts share only by its first byte
    shared = "x" * 50
    rows = spark.createDataFrame([(1, shared + "é"), (2, shared + "è!")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows, whole_characters=True).collect()}
    assert kept == {1: (shared + "é").encode(), 2: b"!"}


def test_repeats_of_very_long_texts_cut_in_pieces(monkeypatch):
    import pyarrow as pa
    rng = np.random.default_rng(1)
    text = rng.integers(97, 123, 5000, dtype=np.uint8).tobytes()
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 700)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([0], pa.int32()), pa.array([text])],
                                       ["doc_id", "version", "text"])
    pieces_ = list(repeats._pieces(iter([batch]), 50))
    starts = [p[2][0] + a for p in pieces_ for a in range(len(p[3]) - 49)]
    assert len(pieces_) > 5 and starts == list(range(len(text) - 49))


def test_suffix_ranks_group_equal_prefixes():
    data = np.frombuffer(b"abcabcabcabcabcabcabcabcabcxabcabcabcabcabcabc", np.uint8)
    ranks = repeats.suffix_ranks(data, 20)
    full = [data.tobytes()[i:i + 20] for i in range(len(data) - 19)]
    assert all((ranks[i] == ranks[j]) == (full[i] == full[j]) and (ranks[i] < ranks[j]) == (full[i] < full[j])
               for i in range(len(full)) for j in range(len(full)))


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_brute_force(docs, no_docs):
    prints = {i: brute_fingerprint(t) for i, t, *_ in made_up_docs()}
    root = roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_close_fingerprints_are_all_joined(spark, max_bits):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(8)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits).collect()
    near = {(a, b) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    found = {(r.a, r.b) for r in pairs}
    assert found <= near
    assert roots(signed, lambda a, b: (a, b) in near) == roots(signed, lambda a, b: (a, b) in found or (b, a) in found)


def test_a_hot_entry_is_split_without_losing_links(monkeypatch):
    rng = random.Random(5)
    prints = np.array(sorted({0xABCD << 40 | sum(1 << b for b in rng.sample(range(34), rng.randint(0, 4)))
                              for _ in range(3000)}), np.uint64)
    whole = set(zip(*(x.tolist() for x in simhash._forest(prints, 2))))
    monkeypatch.setattr(simhash, "SPLIT", 16)
    links = list(zip(*(x.tolist() for x in simhash._entry_links(prints, 2))))
    assert all((a ^ b).bit_count() <= 2 for a, b in links) and len(links) == len(whole) < len(prints)
    both = [spans(prints.tolist(), found) for found in (whole, links)]
    assert both[0] == both[1]


def spans(ids: list[int], links) -> dict[int, int]:
    """The smallest id that each id reaches over ``links``."""
    root = {i: i for i in ids}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # several levels of intervals
    monkeypatch.setattr(embedding_dedup, "FANOUT", 2)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    rows = [(i, int(i % 3) if i % 11 else None, (centres[i % 12] + rng.normal(size=10) * 0.3).astype("f4").tolist())
            for i in range(160)]
    rows += [(200 + i, 1, rows[1][2]) for i in range(5)]
    rows += [(300, 1, None), (301, 1, []), (302, 1, [0.0] * 10), (303, 1, [float("nan")] * 10), (304, 1, [None] * 10),
             (305, 1, [1.0, 2.0])]
    ok = {i: (lab, np.array(v, float)) for i, lab, v in rows if lab is not None and i not in range(300, 305)}
    cos = lambda x, y: len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93
    linked = lambda a, b: a in ok and b in ok and ok[a][0] == ok[b][0] and bool(cos(ok[a][1], ok[b][1]))
    ids = [r[0] for r in rows]
    root = roots(ids, linked)
    want = {i: (sum(linked(i, j) for j in ids if j != i), root[i], root[i] == i) for i in ids}
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert {r[0]: tuple(r[1:]) for r in embedding_dedup.near_vectors(vectors).collect()} == want
    assert embedding_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_pieces_equal_the_library_and_decode_back(docs, no_docs):
    own = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    done = pieces.decode(pieces.encode(docs)).collect()
    assert all(r.piece_ids == (None if r.text is None else own.encode(r.text)) and r.decoded == r.text for r in done)
    odd = docs.sparkSession.createDataFrame([("  a   b \n\n c\t",), ("<s> ①ﬁ 🎉🎉 ▁x▁ y",), ("▁",), ("x\n y",)], "text string")
    assert all(r.piece_ids == own.encode(r.text) for r in pieces.encode(odd).collect())
    assert pieces.decode(pieces.encode(no_docs)).count() == 0
    at_once = {r.doc_id: (r.piece_ids, r.decoded, r.row) for r in pieces.encode_and_decode(docs).collect()}
    assert at_once == {r.doc_id: (r.piece_ids, r.decoded, r.row) for r in done}


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, start, want = Tokenizer.from_file(path), 0, {}
    for i, text, *_ in made_up_docs():
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    read = lambda d: token_files.read(token_files.write(d, new_work_dir(spark, "tokens"), path, 2)).collect()
    assert {r[0]: tuple(r[1:]) for r in read(docs)} == want
    assert read(no_docs) == []
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "2")  # a part is closed between batches
    try:
        parts = token_files.write(docs, new_work_dir(spark, "tokens"), path, 2, part_tokens=1)
        assert parts.groupBy("task").count().agg({"count": "max"}).first()[0] > 1
        assert {r[0]: tuple(r[1:]) for r in token_files.read(parts).collect()} == want
    finally:
        spark.conf.set(batch, before)


def test_letters_that_grow_and_special_tokens_encode_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "From İstanbul. to <|endoftext|> and a<|endoftext|>b"  # made up for the test
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert want.count(49407) == 2 and token_files.load(path).encode(pa.array([text]), 2)[0].tolist() == [*want, 2]


def test_quality_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert all(r.right > 0.97 for r in found.collect())


def test_quality_keeps_columns_and_odd_texts(spark, docs, no_docs):
    labels = spark.read.parquet(f"{sf_dir('sf0.01')}/labels.parquet")
    model = quality.fit(spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet"), labels)
    scored = quality.score_documents(docs, model)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score_documents(no_docs, model).count() == 0


def test_language_of_held_out_documents_and_mixed_text(spark, no_docs):
    all_docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    model = language.fit(all_docs)
    found = language.identify(all_docs.where(language.fold(F.col("doc_id")) == 0), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    import pyarrow as pa
    pure = found.where("lang = lang_pred AND length(text) > 300")  # texts of one language throughout
    by = {r.lang: r.text for r in pure.groupBy("lang").agg(F.max_by("text", "score").alias("text")).collect()}
    mixed = " ".join(by["en"].split()[:30]) + " " + " ".join(by["fr"].split()[:30])
    chance, _, _ = model.label(pa.array([mixed.lower()]))
    names = [model.languages[i] for i in chance.argmax(1)]
    assert names[:25].count("en") > 22 and names[-25:].count("fr") > 22
    odd = spark.createDataFrame([(None,), ("",), ("12 … ++",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.identify(no_docs, model).count() == 0


def test_models_without_labels_know_nothing(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()} == {0.5}
    model = language.fit(no_docs.withColumn("lang", F.lit("en")))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {("und", 0.0)}


def test_leaks_survive_other_numbers_and_names(spark, no_docs):
    question = ("On Monday morning Alice buys 12 apples and 7 pears for 30 cents. If Alice gives 7 pears to her brother,"
                " how many of the 12 apples does Alice have left after lunch")
    swapped = question.replace("Alice", "Bruno").replace("12", "95").replace("7", "6").replace("cents", "euros")
    mixed_up = " ".join(w if not w.isdigit() else str(i) for i, w in enumerate(question.replace("Alice", "Bruno").split()))
    texts = ["some words before. " + question + " and after", "Well. " + swapped, question[:60], None, "", question.lower(),
             " ".join("plain words of no interest at all".split() * 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("item_id", F.lit("own"))
    bench = spark.createDataFrame([(5, question), (6, None), (7, ""), (8, "two words")], "item_id long, text string")
    found = {r.doc_id: {x.item_id for x in r.leaks} for r in decontamination.mark_leaks(docs, bench).collect()}
    assert found[0] == found[1] == found[5] == {5} and not any(found[i] for i in (2, 3, 4, 6))
    assert decontamination.drop_leaks(docs, bench).columns == docs.columns
    kept = {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()}
    assert {2, 3, 4, 6} <= kept and not kept & {0, 1, 5}
    assert decontamination.mark_leaks(no_docs, bench).count() == 0
    assert decontamination.drop_leaks(docs, bench.limit(0)).count() == docs.count()
    assert mixed_up != question


def leaks(item: str, *texts: str) -> list[bool]:
    return [bool(f) for f in decontamination.Benchmark([1], pa.array([item])).search(pa.array(texts))]


def test_an_item_is_found_beside_its_own_variants():
    item = "the shop sells 12 red pens and 7 blue pens for 30 cents so how much do 5 pens cost"
    variants = [item.replace("12", str(n)).replace("7", str(n + 1)).replace("30", str(n + 2)).replace("5", str(n + 3))
                for n in (40, 50, 60)]
    numbers = iter(range(100, 200))
    no_variant = " ".join(str(next(numbers)) if w == "2" else w for w in "add 2 to 2 and 2 to 2 then take 2 from 2".split())
    assert leaks(item, " ".join([variants[0], item, variants[1]]), " ".join(variants), item[:40] + " " + variants[0][:40]) == [
        True, True, False]
    assert leaks("add 2 to 2 and 2 to 2 then take 2 from 2", no_variant, no_variant + " " + no_variant) == [False, False]


def test_names_are_found_wherever_they_stand():
    item = "Alice has 12 apples. Alice gives 5 to Ben. How many does Alice keep?"
    other = item.replace("Alice", "Zoe").replace("Ben", "Tom")
    she = "She has 12 apples and she likes to eat them. How many does he keep?"
    assert leaks(item, item, other, item.lower(), other.lower(), item.upper(), she) == [True] * 5 + [False]
    assert leaks("What is the capital of this country", "A heading\nWhat is the capital of this country") == [True]
    assert leaks("Read this.\nWhat is the capital", "read this. what is the capital") == [True]
    assert leaks("Who is the President of France?", "Ask who is the king of Spain?", "who is the President of France") == [
        False, True]
    assert leaks("Alice's brother has 5 pens. How many does Alice have then", "Zoe's brother has 6 pens. How many does Zoe"
                 " have then") == [True]
    assert leaks("Alice Ben Carol Dave Emma", "some plain words that name nobody at all") == [False]


def test_short_items_do_not_match_other_texts():
    texts = ["The answer is 40 for sure", "it weighs 99 kg", "Yes, we can", "12", "12 cm", "yes"]
    assert leaks("12", *texts) == [False, False, False, True, False, False]
    assert leaks("12 cm", *texts) == [False] * 4 + [True, False]
    assert leaks("Yes", *texts) == [False] * 5 + [True]
    measures = "12 cm, 7 kg, 5 m and 30 days"  # hardly a word beside its values
    assert leaks(measures, "so 12 cm, 7 kg, 5 m and 30 days", "so 40 cm, 8 kg, 9 m and 10 days") == [True, False]


def test_numbers_match_in_any_spelling():
    item = "a train runs 7 km in 12 minutes so how far does it run in a day"
    assert leaks(item, item.replace("7 km", "5km"), item.replace("12", "twelve"), item.replace("7 km in 12", "8km in ninety"),
                 item.replace("train runs", "plane flies").replace("run in", "fly for")) == [True, True, True, False]


def test_blocks_of_the_benchmark_find_what_one_does(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(i, t) for i, t, *_ in made_up_docs()][:7], "item_id long, text string")
    found = lambda: sorted((r.row, sorted(x.item_id for x in r.leaks or []))
                           for r in decontamination.mark_leaks(docs, bench).collect())
    whole = found()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    assert found() == whole and any(items for _, items in whole)


def test_archive_of_no_pages(spark):
    warc.register(spark)
    folder = new_work_dir(spark, "warc")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_rows(none).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0


def test_archive_round_trip(spark):
    warc.register(spark)
    big = "<p>" + "é" * 900
    pages = spark.createDataFrame([(1, "http://a.example/", big), (2, "http://b.example/", big), (3, None, None),
                                   (4, "http://c.example/", "short"), (5, "http://d.example/", "short"),
                                   (6, "http://e.example/", big)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "warc")
    warc.archive_rows(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    want = {1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("response", None), 5: ("response", None),
            6: ("response", None)}
    number = lambda s: s and int(s.rpartition(":")[2])
    assert {number(r.record_id): (r.record_type, number(r.refers_to)) for r in read.collect()} == want
    texts = {number(r.record_id): bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()}
    assert texts == {3: "", 4: "short", 5: "short", 6: big}
    full = {number(r.record_id): r for r in read.collect()}[1]
    assert full.payload_bytes == len(big.encode())
    assert full.payload_digest == "sha1:" + hashlib.sha1(big.encode()).hexdigest()
    # the same records, packed by another writer and not packed at all
    local = folder.removeprefix("file://").removeprefix("file:")
    other = local + "-other"
    os.mkdir(other)
    raw = b"".join(gzip.open(os.path.join(local, n)).read() for n in sorted(os.listdir(local)) if n.endswith(".gz"))
    with gzip.open(f"{other}/a.warc.gz", "wb") as packed, open(f"{other}/b.warc", "wb") as plain:
        packed.write(raw[:raw.index(b"WARC/1.1", 10)])
        plain.write(raw)
    assert spark.read.format("warc").load(other).where("payload_bytes >= 0").count() == 7


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    article = ("<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>One <b>two</b>\n three"
               "<br>four<p>Five<script>if (a < b) '</p>'</script><div class=comments><p>nice!</div></article><footer>F</footer>")
    assert main_text.blocks(article, "h")[0] == ["Title & more", "One two three four", "Five"]
    loose = lambda i: f"<body><div><p>About this site</p></div><div><p>Text number {i}</p></div><!-- <p>no</p> --></body>"
    rows = [(i, f"http://host.example/{i}", loose(i)) for i in range(6)]
    rows += [(10, "http://other.example/", loose(10)), (11, None, None), (12, "x", ""), (13, "http://host.example/a", article)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    texts = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert [texts[i] for i in range(6)] == [f"Text number {i}" for i in range(6)]
    assert texts[10] == "About this site\nText number 10" and texts[11] == texts[12] == ""
    assert texts[13] == "Title & more\nOne two three four\nFive"
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_boxes_that_many_articles_of_a_site_repeat_are_deleted(spark):
    box = "<div class='box'><h2>Our book</h2><p>Order it today.</p></div>"
    page = lambda text, inside: f"<nav>Menu</nav><article><h1>{text}</h1>{inside}<p>{text}, told at length.</p><p>The end.</p></article>"
    whole = lambda text: f"{text}\n{text}, told at length.\nThe end."
    boxed = lambda text: whole(text).replace("\n", "\nOur book\nOrder it today.\n", 1)
    rows = [(i, "http://a.example/", page(f"Story {i}", box)) for i in range(5)]
    rows += [(10 + i, "http://b.example/", page(f"Story {i}", box)) for i in range(4)]  # on too few pages
    rows += [(20 + i, "http://c.example/", page("One story", box)) for i in range(6)]  # copies of one article
    rows += [(30 + i, "http://d.example/", f"<article><div>{page('Inner', '')}</div></article>") for i in range(6)]
    texts = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: whole(f"Story {i}") for i in range(5)} | {10 + i: boxed(f"Story {i}") for i in range(4)}
    assert texts == want | {20 + i: boxed("One story") for i in range(6)} | {30 + i: whole("Inner") for i in range(6)}


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><article><p>Real text</article>",
    "<body class='sidebar'><p>Real text",
    "<div class='content with-comments'><article><p>Real text</article></div>",
    "<form id=page><div class='header content'><main><p>Real text</main></div></form>",
    "<div class='content comments'><article><p>Real text</article></div><p>Top",
    "<script>'<article>'</script><!-- <article> --><p>Real text",
    "<main><p>Real text</main><article><p>A teaser</article>",
    "<main><p>Real text<div class=comments><article>nice</article></div></main>",
    "<article><p>Real text<article class='comment'>nice</article></article>",
    "<article>Real <a href='/shop?id=menu'>text</a></article>",
    "<article><p data-id='footer'>Real text</p></article>",
    "<article><p title='a id=nav b'>Real text</p></article>",
    "<article><p class='job-search'>Real text</p><p class='ad'>Buy</p></article>",
    "<article><p>Real text</article><!-- cut off",
])
def test_the_article_is_found_among_parsed_elements(page):
    assert main_text.blocks(page, "h")[0] == ["Real text"]


def test_unclosed_tags_take_no_long_time():
    begin = time.monotonic()
    assert main_text.blocks("<p>Real text</p>" + "<a " * 350_000, "h")[0][0] == "Real text"
    assert time.monotonic() - begin < 10


def test_results_replace_columns_of_the_same_name(spark, docs):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    plain = docs.withColumn("lang", F.lit("en")).drop("kept")
    runs = {
        ("piece_ids",): pieces.encode, ("piece_ids", "decoded"): pieces.encode_and_decode,
        ("score",): lambda d: quality.score_documents(d, quality.fit(d, labels)),
        ("lang_pred", "score"): lambda d: language.identify(d, language.fit(d)),
        ("leaks",): lambda d: decontamination.mark_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(3)),
        ("kept", "n_removed", "n_spans"): repeats.remove_repeats,
    }
    for names, run in runs.items():
        clash = plain.withColumns({n: F.lit("own") for n in names}).withColumn("_lower", F.lit("mine"))
        want, got = run(plain), run(clash)
        assert sorted(got.columns) == sorted([*want.columns, "_lower"])
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
        assert {r[0] for r in got.select("_lower").collect()} == {"mine"}
