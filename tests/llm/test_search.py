"""Ranked search, source differences and best-fit packing, against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from eventide.llm import bin_packing, ranked_search, source_audit
from tests.llm.conftest import ODD

WORDS = ["the", "of", "river", "Water", "über", "日本", "x1", "7", "mill", "stone", "K", "house"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def random_texts(rng, n):
    weights = [2 ** -i for i in range(len(WORDS))]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(WORDS, weights, k=rng.randrange(0, 40))) for _ in range(n)]
    return texts + texts[:n // 10] + [None, ""]


def ranking(docs, items, top):
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)) for i, t in docs}
    filled = {i: Counter(t) for i, t in terms.items() if t}
    total, size = len(filled), sum(len(t) for t in terms.values())
    df = Counter(w for held in filled.values() for w in held)
    out = []
    for item, text in items:
        own = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        scores = []
        for i, held in filled.items():
            m = 10 + 90 * held.total() * total // size
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1)))
                        * (1000000000 * held[w] // (1000 * held[w] + 8 * m)) for w in own if w in held)
            scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])]
    return sorted(out)


@pytest.mark.parametrize("stride, short, segment", [(4096, 2048, 1 << 20), (7, 40, 100)])
def test_search_like_scoring_every_document(spark, monkeypatch, stride, short, segment):
    rng = random.Random(stride)
    docs = list(enumerate(random_texts(rng, 600)))
    items = [(i, " ".join(rng.choices([*WORDS, "absent"], k=rng.randrange(0, 9)))) for i in range(40)] + [(99, None)]
    batches = [ranked_search.Best(5) for _ in items]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame([*items, items[3]], "item_id int, text string")
    found = ranked_search.search(frame, queries, top=5)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 5)
    # the same index with lists that are cut, summed and skipped in other places
    monkeypatch.setattr(ranked_search, "STRIDE", stride)
    monkeypatch.setattr(ranked_search, "SHORT_POSTINGS", short)
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    (block,) = ranked_search._query_blocks(queries, "item_id", "text")
    postings = ranked_search._postings(frame, block.words).toArrow()
    weights = [math.floor(1000 * math.log((2 * len(postings) + 2) / (2 * n + 1)))
               for n in ranked_search._frequencies(ranked_search._postings(frame, block.words), len(block.words)).tolist()]
    corpus = ranked_search.Corpus(len(postings), sum(postings["size"].to_pylist()), ranked_search.np.array(weights))
    for rows in ranked_search._segments(iter(postings.to_batches(max_chunksize=50))):
        part = ranked_search.Segment(rows, corpus)
        for query, best in zip(block.terms, batches):
            part.search(query, best)
    again = [(item, k + 1, i, s) for item, best in zip(block.ids, batches)
             for k, (i, s) in enumerate(zip(best.ids.tolist(), best.scores.tolist()))]
    assert sorted(again) == ranking(docs, items, 5)


def test_search_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", "id words", 1), ("b", None, 1), (None, "same", 2)], "item_id string, text string, rank int")
    rows = ranked_search.search(odd_docs, items).collect()
    assert {(r["item_id"], r["doc_id"]) for r in rows} == {("a", None), ("a", 6), ("a", 7), (None, 6), (None, 7)}
    assert [r["rank"] for r in rows if r["item_id"] is None] == [1, 2, 3]
    assert ranked_search.search(no_docs, items).count() == 0
    assert ranked_search.search(odd_docs, items.limit(0)).count() == 0


def audit(rows, least, top):
    """All differences between sources, computed from plain counters."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= least]
        own = {s: {w: c[w] for w in kept} for (g, s), c in counts.items() if g == lang}
        whole = {w: sum(c[w] for c in own.values()) for w in kept}

        def shares(c, kept=kept):
            return {w: 1 + 1000000000 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}
        all_shares = {s: shares(c) for s, c in own.items()}
        usual = shares(whole)
        for s, p in all_shares.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), o.encode(), o) for o, q in all_shares.items() if o != s]
            marks = [(usual[w] - p[w], w.encode(), w) for w in kept if own[s][w] and p[w] > usual[w]]
            out += [(lang, s, "pair", o, -v, k + 1) for k, (v, _, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", w, -v, k + 1) for k, (v, _, w) in enumerate(sorted(marks)[:top])]
    return sorted(out)


def test_sources_like_plain_counters(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SHARD_TERMS", 4)
    monkeypatch.setattr(source_audit, "GROUP_TERMS", 3)
    monkeypatch.setattr(source_audit, "GROUP_SOURCES", 2)
    rng = random.Random(11)
    rows = [(t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", "z", None])) for t in random_texts(rng, 900)]
    # a language without common terms, a source without any term, one source alone
    rows += [("lonely words", "fr", "a"), ("other", "fr", "b"), ("1 2 3", "en", "digits"), ("once", "it", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = source_audit.audit_sources(docs.selectExpr("*", "1 AS count", "'x' AS term", "0 AS rank"), top=4)
    assert sorted(map(tuple, found.collect())) == audit(rows, 30, 4)
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 1)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 1)
    assert sorted(map(tuple, source_audit.audit_sources(docs, top=4).collect())) == audit(rows, 30, 4)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_terms_without_gaps():
    words = [f"w{i}" for i in range(5000)]
    levels, order = source_audit.perfect_levels(words)
    shard = source_audit.Shard(7, levels, source_audit.pa.array(order))
    assert sorted(shard.numbers(source_audit.pa.array(words)).tolist()) == list(range(7, 5007))
    assert shard.numbers(source_audit.pa.array(order)).tolist() == list(range(7, 5007))
    assert set(shard.numbers(source_audit.pa.array([f"v{i}" for i in range(5000)])).tolist()) == {-1}


def test_packing_needs_few_bins(spark):
    rng = random.Random(12)
    sizes = []
    for _ in range(300):  # full sequences, cut into a few pieces
        cuts = sorted(rng.sample(range(1, 100), rng.randrange(0, 4)))
        sizes += [b - a for a, b in zip([0, *cuts], [*cuts, 100])]
    rng.shuffle(sizes)
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "id long, length int").selectExpr("*", "'x' AS part")
    packed = bin_packing.pack(rows.repartition(4), capacity=100).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == list(enumerate(sizes))
    used = defaultdict(list)
    for r in packed:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in used.values():
        place = 0
        for offset, length in sorted(own):
            assert offset == place
            place += length
        assert place <= 100
    first = bin_packing.best_fit({}, Counter(sizes), 100)
    assert 300 <= len(used) <= min(sum(first.values()), 302)
    with pytest.raises(ValueError):
        bin_packing.pack(rows, capacity=50)
    assert bin_packing.pack(rows.limit(0)).count() == 0


def test_children_hold_every_document_once():
    rng = random.Random(13)
    counts = dict(Counter(rng.randrange(1, 60) for _ in range(500)))
    members = bin_packing.evolve([], counts, 100, rng)
    for member in members:
        held = Counter()
        for kind, n in member.items():
            assert bin_packing.filled(kind) <= 100
            for size, each in kind:
                held[size] += each * n
        assert held == counts


def test_pieces_give_back_every_document(spark, odd_docs, no_docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    pieces = bin_packing.document_pieces(odd_docs, path, end_id=0, capacity=16)
    rows = bin_packing.pack(pieces, capacity=16).collect()
    by_doc = defaultdict(list)
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) <= 64 and (r["piece"] == 0 or r["length"] == 16)
        by_doc[r["doc_id"]].append((r["start"], r["piece"], bytes(r["ids"])))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text, _ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        copies = sum(i == j for j, *_ in ODD)
        own = sorted(by_doc[i])[::copies]
        assert b"".join(x for *_, x in own) == source_audit.np.array(ids, "<u4").tobytes()
        assert [p for _, p, _ in own] == list(range(len(own)))
    assert bin_packing.pack(bin_packing.document_pieces(no_docs, path, end_id=0)).count() == 0
