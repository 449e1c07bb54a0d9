"""Text operators on small rows, against brute force and round trips.  All texts here are made up."""

import hashlib
import math
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinerank.llm.chat_format import format_turns, parse_turns, read_back, render_turn
from cinerank.llm.fingerprints import fingerprint, likeness, positions
from cinerank.llm.language_model import score_texts
from cinerank.llm.mixing import mix_sources
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.neighbours import nearest
from cinerank.llm.packing import best_fit_runs, pack_documents
from cinerank.llm.substring_dedup import remove_repeats
from cinerank.llm.tokens import Encoder
from cinerank.llm.toxicity import score_toxicity, train
from cinerank.llm.warc import payload_digest, read_warc, write_warc

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, id string, kept string"


def text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, very long and repeated texts, near copies, and columns whose names clash."""
    base = text(1, 100).split(" ")
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (3, 50, 99)]
    texts = [None, "", " \n\t ", "one", "ONE", text(2, 30000), "x" * 100000, " ".join(base), " ".join(base), *near]
    texts += [text(i, 40) for i in range(10, 30)]
    sources = ["a", "b", None]
    return spark.createDataFrame([(i, t, sources[i % 3], "x", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {}
    for r in docs.collect():
        w = [x.lower() for x in words(r.text)]
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in got.items())
    assert near_duplicates(nothing).count() == 0


def winnowed(text):
    """(hash, position) of the smallest hash in every four successive runs of three words, the rightmost on ties."""
    units = [u for w in words(text) for u in ([w] if len(w) <= 16 else w)]
    hashes = []
    for i in range(max(1, len(units) - 2) if units else 0):
        value = 42
        for unit in units[i : i + 3]:
            value = xxhash.xxh64_intdigest(unit.encode(), value)
        hashes.append((value >> 31 & 0xFFFFFFFF, -i))
    picked = [min(hashes[i : i + 4]) for i in range(max(1, len(hashes) - 3) if hashes else 0)]
    return [(value, -i) for value, i in dict.fromkeys(picked)]


def test_fingerprints_match_plain_winnowing(docs):
    rows = docs.select("text", fingerprint(F.col("text")).alias("f")).select("text", "f", positions(F.col("f")).alias("p"))
    for r in rows.collect():
        assert [(f >> 31, p) for f, p in zip(r.f, r.p)] == winnowed(r.text)
    same = docs.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text"))).alias("x")).distinct().collect()
    assert [r.x for r in same] == [1.0]


def test_fingerprints_find_a_passage_in_text_without_spaces(spark):
    characters = [chr(c) for c in np.random.default_rng(4).permutation(np.arange(0x4E00, 0x5600))]
    passage = "".join(characters[:6])
    texts = ["".join(characters[100 * k : 100 * k + 40 + k]) + passage + "".join(characters[1000 + 50 * k :][:50]) for k in range(1, 8)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint(F.col("text")).alias("f")).collect()
    found = [{f >> 31 for f in r.f} for r in rows]
    assert set.intersection(*found)


def test_mix_comes_near_its_targets(docs, nothing):
    rows = mix_sources(docs).toPandas()
    assert rows["size"].tolist() and (rows.taken <= 3 * rows["size"]).all()
    assert math.isclose(rows.groupby("source_size").target.first().sum(), rows["size"].sum())
    # One text holds most words; the mix may end while it is being sent.
    assert abs(rows.taken.sum() - rows["size"].sum()) <= rows["size"].max()
    for _, source in rows.groupby("source_size"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= rows["size"].max()
    assert mix_sources(nothing).count() == 0


def test_mix_ends_within_a_document_of_its_budget(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 60)), f"s{i % 7}") for i in range(700)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert 0 <= got["size"].sum() - got.taken.sum() <= 60
    for _, source in got.groupby("source_size"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 60


def test_runs_place_every_length_once():
    counts = {n: c for n, c in zip(range(1, 101, 3), [5, 1, 17, 2] * 9)}
    fill, total = Counter(), 0
    for length, _, n, first, offset, each in best_fit_runs(counts, 100):
        for k in range(n):
            assert offset + (k % each + 1) * length <= 100
            fill[first + k // each] += length
            total += length
    assert total == sum(n * c for n, c in counts.items()) and max(fill.values()) <= 100
    # As many sequences as placing the documents one by one.
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    assert len(fill) == len(gaps)


def test_packing_leaves_no_gap_and_loses_no_token(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs).toPandas()
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert rows.groupby("doc_id").length.sum().to_dict() == lengths
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 2048
    assert pack_documents(nothing).count() == 0


def test_token_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts: the string of a special token, odd white space, control characters and digits.
    for text_ in ("", "a <|endoftext|> b", "x  \n\n y\u0085z\x1c ", "it's IT'S 'ſ 12१२"):
        ids = Tokenizer.from_file(path).encode(text_, add_special_tokens=False).ids
        assert np.frombuffer(Encoder(path)(text_), dtype="<u4").tolist() == ids


def test_repeated_passages_go_and_short_sentences_stay(spark, nothing):
    passage = ". ".join(text(i, 12) for i in range(5)) + "."
    rows = [(1, f"First. {passage} End."), (2, f"Other start. {passage} Own end."), (3, "First. End."), (4, None)]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].text == "Other start. Own end."
    span = got[2].removed[0]
    assert rows[1][1][span.start : span.end] == passage
    assert (got[1].text, got[3].text, got[4].text) == (rows[0][1], rows[2][1], None)
    assert remove_repeats(nothing).count() == 0


def test_repeated_passages_go_wherever_they_begin(spark):
    shared = text(1, 26)
    line = f"{text(2, 3000)} {shared} {text(3, 3000)}"
    signs = "".join(chr(0x4E00 + i) for i in np.random.default_rng(4).integers(0, 5000, 60))
    rows = [(1, f"One {shared} two."), (2, line), (3, f"Three. Four {text(1, 26)} five"), (4, f"six {text(1, 24)} seven")]
    rows += [(5, f"\u4e00{signs}\u4e01"), (6, f"\u4e02\u4e03{signs}\u4e04")]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[rows[i - 1][1][s.start : s.end] for s in got[i].removed] for i in range(1, 7)] == [[], [shared], [shared], [], [], [signs]]
    assert (got[3].text, got[6].text) == ("Three. Four five", "\u4e02\u4e03\u4e04")


def test_base_scores_are_exact(docs, nothing):
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {r.doc_id: [w.lower() for w in words(r.text)] + [None] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert math.isclose(got[i].base_score, want, abs_tol=1e-6) and got[i].n_tokens == len(t)
        assert got[i].n_known == sum(counts[w] > 0 for w in t) and got[i].score <= 0
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_the_rounds(docs, monkeypatch):
    monkeypatch.setattr("cinerank.llm.language_model.SLICE_TOKENS", 2000)
    one, many = (score_texts(docs, F.col("doc_id") % 2 == 0, round_bytes=n).toPandas().set_index("doc_id") for n in (1 << 27, 20000))
    assert np.allclose(one.score, many.score.loc[one.index]) and len(one) == len(many)


def test_a_pair_seen_once_scores_higher_than_an_unseen_one(spark):
    rows = [(0, "red fox"), (2, "blue hen"), (4, text(1, 300)), (1, "red fox"), (3, "red hen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 2 == 0).collect()}
    assert got[1] > got[3] + 0.1


def test_unseen_misspellings_score_higher(spark, docs, nothing):
    rows = [(i, text(i, 20) + (" blockhead" if i % 2 else ""), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table.drop("toxic"), table)
    tests = spark.createDataFrame([(1, text(1000, 20) + " blockheadz"), (2, text(1000, 20) + " sunshine")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(tests, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert score_toxicity(nothing, train(nothing, table)).count() == 0


def test_toxic_passages_count_late_in_texts_without_spaces(spark):
    # Made-up strings of Chinese characters; four of them in a row stand for an insult.
    signs = lambda i: "".join(chr(0x4E00 + k) for k in np.random.default_rng(i).integers(0, 300, 40))
    insult = "\u8000\u8111\u8222\u8333"
    rows = [(i, signs(i) + (insult if i % 2 else "") + signs(i + 1000)[:5], i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table.drop("toxic"), table)
    tests = [(1, signs(5000) + insult + signs(5001)[:5]), (2, signs(5000) + signs(5001)[:9])]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_nearest_reaches_most_true_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[5] = vectors[6] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores, kind="stable")[:5]) & set(found.vec_id))
    assert len(got) == 60 and hits >= 0.9 * 60
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist()[:2] == [5, 6]


@pytest.mark.parametrize("body", ["", "\\", "</turn>", "\\### x", "a\n</turn>\n### user: b", "\\\\</turn>\\", "### "])
def test_any_text_survives_the_chat_grammar(body):
    formatted, start, end = render_turn("assi: stant\n", body)
    assert parse_turns(formatted) == [("assi: stant\n", body)] and formatted[end:] == "\n</turn>\n"


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", None), (2, 0, None, "é")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_turns(table)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb </turn>\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (9, hashlib.sha256(b"b </turn>").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_archives_read_back_at_any_split(spark):
    pages = [(i, f"http://x/{i}", t) for i, t in enumerate(["a", "a", None, "é" * 50000, "", "WARC/1.1\r\n\r\n", "a"])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = write_warc(table, "page_id", "url", "html")
    for split in (50, 1 << 20):
        got = {r.id: r for r in read_warc(spark, archives, split).collect()}
        assert {i: r.refers_to for i, r in got.items()} == {0: 6, 1: 6, 2: 4, 3: None, 4: None, 5: None, 6: None}
        for i, _, html in pages:
            payload = (html or "").encode()
            assert (got[i].payload_digest, got[i].payload_bytes) == (payload_digest(payload), len(payload))


def test_archives_keep_every_payload_of_a_repeated_id(spark):
    pages = [(5, "u", "a"), (5, "u", "only here"), (9, "u", "a"), (None, "u", "a")]
    archives = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html")
    got = {(r.id, r.payload_digest): (r.record_type, r.refers_to) for r in read_warc(spark, archives).collect()}
    a, only = payload_digest(b"a"), payload_digest(b"only here")
    assert got == {(5, a): ("revisit", 9), (5, only): ("response", None), (9, a): ("response", None), (None, a): ("response", None)}


def test_damaged_archives_are_reported(spark, tmp_path):
    # The archive is damaged on purpose in its middle record.
    pages = [(i, "u", text(i, 50)) for i in range(3)]
    archives = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), "page_id", "url", "html")
    content = bytearray(open(archives.first().path.removeprefix("file:"), "rb").read())
    second = content.find(b"\x1f\x8b\x08", 10)
    content[second + 60 : second + 90] = bytes(30)
    (tmp_path / "x.warc.gz").write_bytes(content)
    table = spark.createDataFrame([(f"file://{tmp_path}/x.warc.gz", len(content))], "path string, bytes long")
    assert sorted((r.record_type, r.id) for r in read_warc(spark, table).collect() if r.id != None) == [("response", 0), ("response", 2)]
    assert read_warc(spark, table).filter("record_type = 'damaged'").count() == 1
