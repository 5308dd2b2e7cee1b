"""Benchmark passages, whitened vectors and phrases, compared with plain versions on invented tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import contamination, phrases
from strata.llm.contamination import find_overlaps, remove_overlaps
from strata.llm.phrases import PhraseTrie, find_phrases, words_and_pairs, words_of
from strata.llm.whitening import cross_products, whiten


def sentence(rng, n, letters="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(letters, k=3)) for _ in range(n))


# ---------------------------------------------------------------- benchmark passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlaps(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        theirs = plain_words(passage)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def leaks():
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.choice([4, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "..."), (33, "Short, one."), (2, items[2][1]), (34, items[4][1]), (35, items[7][1] + " end")]
    texts = [None, "", " .-", "SHORT one", "short\x00one naïve", "shorté one", "é" * 30_000, sentence(rng, 5_000)]
    for _, passage in items[:30]:
        texts.append(f"{sentence(rng, 7)}. {passage.upper().replace(' ', ' - ')}! {sentence(rng, 30)} {passage}{passage[:20]}")
        words = passage.split()
        texts.append(" ".join(words[:-1] + ["changed"]))
    return items, texts


@pytest.mark.parametrize("index_bytes", [contamination.INDEX_BYTES, 500])
def test_overlaps_equal_all_pairs(spark, monkeypatch, leaks, index_bytes):
    monkeypatch.setattr(contamination, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(contamination, "PIECE_WINDOWS", 7)
    items, texts = leaks
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], None, None)],
                                 "doc_id long, text string, row string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_overlaps(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        n, hit, found = plain_overlaps(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), found)
        assert [i for h in r.hits for i in range(h.first, h.last)] == hit


def test_passages_are_cut_out_or_documents_dropped(spark, leaks):
    items, texts = leaks
    passage = items[4][1] if len(items[4][1].split()) >= 10 else next(p for _, p in items if p and len(p.split()) >= 10)
    docs = spark.createDataFrame([(1, f"Ünd before, {passage}! After it come many more words of the text, " + "more " * 60, 5),
                                  (2, passage, 5), (3, "Clean;  text.", 5), (None, None, 5), (4, "", None)],
                                 "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in remove_overlaps(docs, benchmark).collect()}
    assert kept == {1: "Ünd before, ! After it come many more words of the text, " + "more " * 60, 3: "Clean;  text.",
                    None: None, 4: ""}
    assert remove_overlaps(docs, benchmark).columns == docs.columns
    assert remove_overlaps(docs, benchmark.limit(0)).count() == 5
    assert find_overlaps(docs.limit(0), benchmark).count() == 0


# ---------------------------------------------------------------- whitening

def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for bits in (1, 9, 31):
        values = rng.integers(0, 2 ** bits, (700, 5))
        exact = np.triu(values.astype(object).T @ values.astype(object))
        assert (cross_products(values, bits) == exact).all()


def test_whitening_equals_plain_statistics(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [(1000 + i, data[0].tolist(), "x") for i in range(200)] + [(5, data[5].tolist(), "x")]
    rows += [(2000, None, "x"), (2001, [1.0, None] + [0.0] * 4, "x"), (2002, [float("nan")] * 6, "x"),
             (2003, [float("inf")] * 6, "x"), (None, [0.5, -2.0], "x"), (2004, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    got = defaultdict(list)
    for r in whiten(frame).collect():
        got[r.vec_id].append(r)
    x = lambda v: np.floor(256 * np.pad(np.array(v, dtype=float), (0, 6 - len(v)))).astype(np.int64)
    points = [(i, x(v)) for i, v, _ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.unique([p for _, p in points], axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert sum(map(len, got.values())) == 4 * len(points) and set(got) == {i for i, _ in points}
    for i, p in points:
        for r in got[i]:
            c = r.component - 1
            assert (r.n, int(r.deviation)) == (n, sum(int(d) ** 2 for d in n * p - total))
            place = (p - total / n) @ axes[:, c] / np.sqrt(values[c])
            assert abs(r.whitened) == pytest.approx(abs(place), abs=1e-9)
            assert r.explained == pytest.approx(values[c] / values.sum()) and r.identity_error < 1e-9
    places = np.array([[r.whitened for r in sorted(got[i], key=lambda r: r.component)[:4]] for i in range(400) if i != 5])
    assert np.abs(np.cov(places.T, bias=True) - np.eye(4)).max() < 0.1


def test_vectors_without_spread(spark):
    schema = "vec_id long, embedding array<double>"
    rows = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert len(rows) == 4 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in rows)
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], schema)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in line)


# ---------------------------------------------------------------- phrases

def plain_phrases(rows, least, share, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            inside = any(len(q) > len(p) and 100 * b >= share * a and
                         any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items())
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("held, table", [(phrases.HELD_PHRASES, phrases.TABLE_PHRASES), (300, 5)])
def test_phrases_equal_plain_counts(spark, monkeypatch, held, table):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    monkeypatch.setattr(phrases, "TABLE_PHRASES", table)
    monkeypatch.setattr(phrases, "READ_BYTES", 500)
    monkeypatch.setattr(phrases, "READ_WORDS", min(held, 50_000))
    rng = random.Random(6)
    fixed = ["in spite of the", "New York\tcity", "ça\xa0va bien", "the the the the the", "a b"]
    rows = [(None, "en"), ("", "en"), ("  . ", None), ("x" * 50_000, "en"), ("tic tac " * 5_000, "de"), ("same text here. " * 3, "en")]
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else sentence(rng, 3, "ab") for _ in range(rng.randrange(12))]
        rows.append((rng.choice([" ", ". ", "\n", "\x0b", " \x00 "]).join(parts), rng.choice(["en", "en", "en", "fr", None])))
    rows += rows[10:30]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int")
    got = [tuple(r) for r in find_phrases(docs, least=12, top=25).collect()]
    assert sorted(got) == sorted(plain_phrases(rows, 12, 80, 25))
    assert find_phrases(docs.limit(0)).count() == 0


def test_rare_phrases_are_counted_by_hash_only(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "new_folder", lambda spark, name: str(tmp_path / name))
    rng = random.Random(3)
    rows = [(f"{sentence(rng, 5)}. often said so, said {sentence(rng, 2)}",) for _ in range(40)]
    find_phrases(spark.createDataFrame(rows, "text string").selectExpr("text", "'en' lang"), least=30).collect()
    runs = spark.read.parquet(str(tmp_path / "phrase-runs")).where("size > 0")
    assert {r.phrase for r in runs.collect()} == {"often", "said", "so", "often said", "said so", "often said so"}


def test_full_tables_are_split(monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_PHRASES", 3)
    trie = PhraseTrie()
    words = [b"w%d" % i for i in range(5)]
    for word in words:
        trie.numbers[word]
    given = [(1, b, c, d) for b in range(1, 4) for c in range(1, 5) for d in (0, 2)] * 2 + [(2, 1, 1, 0), (1, 3, 0, 0)]
    key = lambda b, c, d: b | c << phrases.WORD_BITS | d << 2 * phrases.WORD_BITS
    for part in (given[:20], given[20:]):
        trie.add([p[0] for p in part], [key(*p[1:]) for p in part])
    assert trie.split == {1}
    for size in (1, 2, 3, 4):
        found, counts = trie.run(size)
        expected = Counter(p[:size] for p in given if p[size - 1])
        assert dict(zip(found.to_pylist(), counts.tolist())) == {b" ".join(words[i - 1] for i in p): n for p, n in expected.items()}
        assert found.to_pylist() == sorted(found.to_pylist())
    assert words_and_pairs(PhraseTrie(), "en", words_of(b"A b. c"), 9) == ([1, 2, 0, 3], [2, 0, 3, 0])
