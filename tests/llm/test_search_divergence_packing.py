"""Lexical search, source divergence and packing against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from clientele.llm import divergence, lexical_search, packing

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOC = "doc_id long, text string, lang string, source string, score string, rank int, term string"


def made_up_docs() -> list[tuple]:
    rng = random.Random(5)
    words = "the of river Stone letter green 12 walk x é ß 你好 don't İz a-b THE q7".split()
    say = lambda n: " ".join(rng.choice(words[:rng.randint(2, len(words))]) for _ in range(n))
    texts = [say(rng.randint(1, 60)) for _ in range(150)] + [say(40)] * 90 + [say(9000), None, "", " ", "...", "12", "É"]
    names = [None, "", "s1", "s2", "s3", "ß"]
    return [(i, t, rng.choice(["en", "en", "de", None, "xx"]) if t and t != "12" else "zz", rng.choice(names), "", 1, "")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOC).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def test_search_equals_scoring_every_document(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)  # several passes
    items = [(1, "The river, the stone"), (2, None), (3, ""), (4, "nowhere to be found"), (5, "你好 12 É é don't"),
             (5, "green"), (6, "green"), (6, "green"), (None, "letter walk"), (7, "a " * 50 + "THE q7 of x")]
    found = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = {i: Counter(found.findall((t or "").translate(LOWER))) for i, t, *_ in made_up_docs()}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(sum(c.values()) for c in terms.values())
    df = Counter(w for c in terms.values() for w in c)
    want = []
    for item, text in dict.fromkeys(items):
        scores = []
        for i, c in terms.items():
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                                * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in found.findall((text or "").translate(LOWER)) if c[w]), i))
        want += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10]) if s]
    rows = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, lexical_search.search(docs, rows).collect())) == Counter(want)
    assert lexical_search.search(no_docs, rows).count() == lexical_search.search(docs, rows.where("false")).count() == 0


def test_a_search_leaves_out_most_documents():
    import numpy as np
    rng = np.random.default_rng(1)
    # two halves that share no term: a query of one half never looks at the other
    lists = [np.sort(rng.choice(100, 12, replace=False)) + 100 * (i % 2) for i in range(4000)]
    tree = lexical_search.TermTree(np.arange(4000), np.full(4000, 100), np.arange(0, 48001, 12), np.concatenate(lists),
                                   np.ones(48000, int), 200)
    looked = []
    spans = tree.spans

    class Watched(list):
        def __getitem__(self, node):
            looked.append(spans[node])
            return spans[node]

    tree.spans, best = Watched(), []
    tree.search(np.array([3, 7, 150]), np.array([900, 800, 1]), best, 10)
    assert len(best) == 10 and sum(b - a for a, b in looked) < 1000


def test_divergence_equals_plain_arithmetic(docs, no_docs, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 50)
    found = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    own, all_, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in made_up_docs():
        terms = found.findall((text or "").translate(LOWER))
        own[lang or "", source or ""].update(terms)
        all_[lang or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = []
    for lang, source in own:
        kept = [w for w, n in held[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return [1 + 10**9 * (counts[w] + 1) // (total + len(kept)) for w in kept]

        mine, every = shares(own[lang, source]), shares(all_[lang])
        far = lambda ps, qs: sum((p - q) ** 2 // q for p, q in zip(ps, qs))
        others = [(-far(mine, shares(own[lang, s])), s.encode()) for k, s in own if k == lang and s != source]
        words = [(-far([p], [q]), w.encode()) for w, p, q in zip(kept, mine, every) if own[lang, source][w] and p > q]
        for part, rows, limit in (("pair", others, None), ("term", words, 4)):
            want += [(lang, source, part, s.decode(), -v, i + 1) for i, (v, s) in enumerate(sorted(rows)[:limit])]
    assert sorted(map(tuple, divergence.audit(docs, limit=4).collect())) == sorted(want)
    assert divergence.audit(no_docs).count() == 0


def test_packing_holds_every_token_once_and_without_gaps(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, path, end_id=1, limit=256, keep_ids=True).checkpoint()
    own = Tokenizer.from_file(path)
    want = {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in made_up_docs()}
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    got = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(got[r.doc_id]) == 256 * r.piece and r.length == len(r.ids) > 0
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids
        got[r.doc_id] += r.ids
    assert got == want
    tokens = sum(map(len, want.values()))
    assert sum(map(len, sequences.values())) == tokens and max(map(len, sequences.values())) <= 256
    assert len(sequences) <= -(-tokens // 256) + 1
    assert packing.pack(no_docs, path, end_id=1).count() == 0


def test_evolved_plans_beat_best_fit_and_hold_all_documents(spark):
    rng = random.Random(2)
    documents = Counter(rng.randint(800, 1700) for _ in range(300))
    first = packing.best_fit(documents, [], 4096)
    plan = packing.plan(spark, documents, 4096)
    assert packing.fewest(documents, 4096) <= packing.sequences_in(plan) < packing.sequences_in(first)
    held = Counter()
    for runs, times in plan:
        assert sum(length * n for length, n in runs) <= 4096
        for length, n in runs:
            held[length] += n * times
    assert held == documents


def test_no_packing_of_small_sets_is_below_the_bound():
    rng = random.Random(4)

    def least(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        head, rest = sizes[0], sizes[1:]
        return min([least(rest, (*rooms[:i], r - head, *rooms[i + 1:])) for i, r in enumerate(rooms) if r >= head]
                   + [least(rest, (*rooms, 10 - head))])

    for _ in range(60):
        sizes = [rng.randint(1, 10) for _ in range(6)]
        assert packing.fewest(Counter(sizes), 10) <= least(tuple(sizes)) <= packing.sequences_in(
            packing.best_fit(Counter(sizes), [], 10))
