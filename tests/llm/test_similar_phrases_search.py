"""The n-gram join, phrase mining and search against brute force.  All texts here are made up."""

import math
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from cinerank.llm import near_dedup, ngram_join
from cinerank.llm.ngram_join import least_differences, overlaps, parity_sketches, similar_documents, spanning_links
from cinerank.llm.phrases import _parts, collocations
from cinerank.llm.search import search

SCHEMA = "doc_id long, text string, lang string, id string, n int"


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in texts], SCHEMA)


def text(seed, n, words=300):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, words, n))


def linked(texts, size=4, percent=85):
    """Smallest id reachable, from all pairs."""
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_documents_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t ", "one", "ONE", "one two three four five six seven", text(1, 20000), "x" * 100000]
    for base in range(6):
        words = text(100 + base, 120).split(" ")
        for copy in range(12):
            changed = list(words)
            for at in rng.integers(0, 120, copy // 3):
                changed[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(changed))
    # Texts with a common part that is just too short for a link, so that one column holds many components.
    common = text(7, 200)
    texts += [f"{common} {text(300 + i, 36)}" for i in range(30)] + [f"{common} {text(300 + i, 34)}" for i in range(0, 30, 7)]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, rows)).collect()}
    assert got == linked(rows)
    assert similar_documents(frame(spark, [])).count() == 0


def test_small_open_columns_are_sent_once(spark, monkeypatch):
    rows = [(i, i, 0, 0, 300 + 60 * (i % 3), [1, 2, i]) for i in range(3, 12)]
    table = spark.createDataFrame(rows, "id long, root long, low long, main long, n long, grams array<long>")
    table = table.withColumn("class", (table.n / 60).cast("int"))

    def sizes(one, other, shared):
        return pa.RecordBatch.from_arrays([pa.array([len(other)]), pa.array([int((shared > 0).sum())])], names=["rows", "links"])

    product = lambda: [tuple(r) for r in ngram_join._product(table, sizes, "rows long, links long").collect()]
    assert product() == [(9, 72)]
    # Cut into blocks, the same columns give the same links, as all sizes here are of neighbouring classes or two apart.
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 4)
    assert sum(links for _, links in product()) == 72 - 2 * 9


def test_overlaps_are_those_of_the_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, n)).astype(np.uint64) for n in (5000, 1, 3, 7000, 0, 40)]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert overlaps(np.concatenate(sets), starts, np.concatenate(sets), starts).tolist() == want


def test_sketches_never_exceed_the_difference_of_their_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 9000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 60, 70, 4000, 8000)] + [np.unique(pool[:4000]), np.unique(pool[20:4100])]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = parity_sketches(np.concatenate(sets), starts)
    i, j = np.array(list(combinations(range(len(sets)), 2))).T
    apart = dict(zip(zip(i, j), least_differences(sketches, i, sketches, j)))
    for (a, b), least in apart.items():
        assert least <= len(np.setxor1d(sets[a], sets[b]))
    assert apart[6, 7] > 90
    assert apart[4, 6] > 1500
    assert least_differences(sketches[4:], j[:1] - 1, sketches[6:], i[:1]).tolist() == [apart[4, 6]]
    assert len(least_differences(sketches, i[:0], sketches, j[:0])) == 0
    assert len(parity_sketches(np.empty(0, dtype=np.uint64), np.zeros(1, dtype=np.int64))) == 0


def test_spanning_links_connect_the_same_nodes():
    i, j = np.array([[5, 4, 3, 2, 9, 9, 8], [4, 3, 2, 1, 8, 7, 7]])
    a, b = spanning_links(i, j, 11)
    assert dict(zip(a.tolist(), b.tolist())) == {2: 1, 3: 1, 4: 1, 5: 1, 8: 7, 9: 7}
    assert len(spanning_links(i[:0], j[:0], 3)[0]) == 0


def mined(rows, least, top, longest=5):
    """The result of counting every phrase as a string."""
    counts, totals = Counter(), Counter()
    for t, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts.update((lang or "und", *w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for (lang, *w), a in counts.items():
        if len(w) < 2 or a < least:
            continue
        n = totals[lang]
        longer = [p for p, f in counts.items() if p[0] == lang and len(p) > len(w) + 1 and f >= a]
        if any(list(p[i : i + len(w)]) == w for p in longer for i in range(1, len(p) - len(w) + 1)):
            continue
        cuts = [(counts[lang, *w[:k]], counts[lang, *w[k:]], k) for k in range(1, len(w))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
        out.append((lang, " ".join(w), a, l, r, n, score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    place = Counter()
    ranked = []
    for lang, *rest in out:
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], *rest))
    return ranked


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_counting_strings(spark, top):
    rows = [(text(i, 400, 12), ["en", "é", None][i % 3]) for i in range(12)]
    rows += [("The  quick\tbrown FOX, the quick brown fox. a a a a a a\r\nthe quick", "en")] * 5
    rows += [(None, "en"), ("", "en"), ("solo", "xx"), ("...", None), ("z" * 70000 + " z", "en")]
    table = spark.createDataFrame([(i % 20, t, lang, 0) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    got = [tuple(r) for r in collocations(table, least=5, top=top).orderBy("lang", "rank").collect()]
    assert got == mined(rows, 5, top)
    assert collocations(frame(spark, [])).count() == 0


def test_phrases_need_little_memory_at_once():
    texts = pa.array([text(i, 2000) for i in range(800)])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(np.zeros(len(texts), dtype=np.int64))], names=["text", "lang_hash"])
    tracemalloc.start()
    try:
        assert sum(len(runs.starting(2)) for _, runs in _parts([batch])) == 800 * 1999
        assert tracemalloc.get_traced_memory()[1] < 130e6
    finally:
        tracemalloc.stop()


def test_sets_of_runs_need_little_memory_at_once(monkeypatch):
    monkeypatch.setattr(ngram_join, "_column_levels", lambda *_: np.zeros(ngram_join.BUCKETS, dtype=np.uint8))
    texts = Mock()
    ngram_join._first_columns(texts, 4, 85)
    texts.sparkSession.sparkContext.broadcast.return_value.value = np.zeros(ngram_join.BUCKETS, dtype=np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(800)), pa.array([text(i, 2000) for i in range(800)])], names=["id", "text"])
    for run in (texts.mapInArrow.call_args.args[0], near_dedup._sketch(2)):
        tracemalloc.start()
        try:
            assert sum(part.num_rows for part in run([batch])) == 800
            assert tracemalloc.get_traced_memory()[1] < 60e6
        finally:
            tracemalloc.stop()


def found(docs, items, top=10):
    """Scores of every document for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, t in items:
        scores = []
        for (i, bag), size in zip(bags, sizes):
            m = 25 + 75 * size * n // max(1, total)
            weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            score = sum(weight(q) * (10**9 * bag[q] // (1000 * bag[q] + 8 * m)) for q in terms(t))
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return out


def test_search_matches_scoring_every_document(spark, monkeypatch):
    texts = [None, "", "?!", "Été w1-w2_w3 W1", "w1" * 3, "w1 " * 500, "x" * 90000] + [text(i, 60, 80) for i in range(60)] * 2
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "w1 w2")]
    items = [(3, "w1 W2 w2, été"), (1, text(500, 30, 80)), (8, None), (9, "unseen"), (2, "w5")]
    want = found(docs, items)
    table = spark.createDataFrame(items, "item_id long, text string")
    for cells, terms in ((1 << 21, 200_000), (20, 3)):
        monkeypatch.setattr("cinerank.llm.search.CELLS", cells)
        monkeypatch.setattr("cinerank.llm.search.BLOCK_TERMS", terms)
        got = [tuple(r) for r in search(frame(spark, docs), table).collect()]
        assert sorted(got) == sorted(want)
    assert search(frame(spark, []), table).count() == 0
    assert search(frame(spark, docs), table.limit(0)).count() == 0
