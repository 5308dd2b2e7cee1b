"""Operators across documents, compared with brute force on small invented tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from strata.llm import near_duplicates
from strata.llm.components import connected_components
from strata.llm.mixing import Mixture, fit_steps, mix_documents, rates_of
from strata.llm.near_duplicates import (OUTLINE, aligned_similarity, compare_outlines, find_near_duplicates,
                                        labelled_shingles, maybe_alike, outline)
from strata.llm.nearest import top_k
from strata.llm.passages import best_chains, find_passages
from strata.llm.tokenizing import tokenizer_file
from strata.llm.url_lists import judge_captures

DOCS = "doc_id long, text string"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for group in range(25):
        base = words(rng, rng.choice([60, 120, 400]))
        for copy in range(rng.choice([1, 2, 5, 20])):
            text = list(base)
            for _ in range(max(1, len(text) // 130) if copy else 0):
                text[rng.randrange(len(text))] = words(rng, 1)[0]
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "a b"), (len(rows) + 3, "a b"), (len(rows) + 4, "a c")]
    classes = {r.doc_id: r.class_id for r in find_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    shingles = [set(labelled_shingles(text or "").tolist()) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both, either = len(shingles[i] & shingles[j]), len(shingles[i] | shingles[j])
            if not either or both / either >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    assert len(classes) == len(rows)
    assert len(set(zip(group, (classes[i] for i in range(len(rows)))))) == len(set(group)) == len(set(classes.values()))
    assert find_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def plain_shingles(text):
    """Five-word shingles with their repeat numbers, without hashing."""
    split, seen = text.split(), Counter()
    runs = [tuple(split[i:i + 5]) for i in range(len(split) - 4)]
    found = set()
    for run in runs:
        found.add((run, seen[run]))
        seen[run] += 1
    return found


def test_copy_with_a_repeated_line_is_a_near_duplicate(spark):
    text = words(random.Random(7), 200)
    texts = [" ".join(text), " ".join(text + text[40:50]), " ".join(words(random.Random(8), 200))]
    shingles = [plain_shingles(t) for t in texts]
    assert len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) > 0.9
    for a in (0, 1, 2):
        for b in (0, 1, 2):
            shared = set(labelled_shingles(texts[a]).tolist()) & set(labelled_shingles(texts[b]).tolist())
            assert len(shared) == len(shingles[a] & shingles[b])
    classes = {r.doc_id: r.class_id for r in find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert classes == {0: 0, 1: 0, 2: 2}


def test_outlines_of_all_blocks_meet_and_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    rng = random.Random(3)
    passage = words(rng, 150)
    texts = []
    for _ in range(30):
        # Two versions of a text around a passage that all texts share.
        text = passage + words(rng, 150)
        texts += [" ".join(text), " ".join(text[:-8] + words(rng, 8))]
    shingles = [labelled_shingles(text) for text in texts]
    rows = [(b"leader", b"%03d" % i, b"%03d" % i, 0.7, outline(s)) for i, s in enumerate(shingles)]
    placed = spark.createDataFrame(rows, "leader binary, a binary, class binary, near double, outline binary")
    found = {(int(r.b), int(r.a)) for r in compare_outlines(placed, 0.8).collect()}
    assert found == {(i, i + 1) for i in range(0, 60, 2)}


def test_outlines_of_short_texts_allow_their_links():
    draw = lambda text: np.frombuffer(outline(labelled_shingles(text)), dtype=np.uint8).reshape(1, OUTLINE)
    assert maybe_alike(draw("a b c d e f g h")[0], draw("a b c d e f g h i"), 0.8).all()
    assert maybe_alike(draw("")[0], draw(""), 0.8).shape == (1,)


def test_alignment_counts_shared_shingles_in_order():
    a, b = np.arange(100), np.concatenate([np.arange(40), [500], np.arange(41, 100)])
    assert aligned_similarity(a, b, 0.8) == pytest.approx(99 / 101)
    assert aligned_similarity(a, a[::-1], 0.8) == 0.0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(3)
    shared = [words(rng, n) for n in (52, 120, 60)]
    rows, planted = [], set()
    for i in range(120):
        text = words(rng, rng.choice([30, 200, 800]))
        if i % 5 == 3:
            passage = list(shared[i % 3])
            passage[len(passage) // 2] = f"changed{i}" if i % 3 == 1 else passage[len(passage) // 2]
            at = rng.randrange(len(text))
            text[at:at] = passage
            planted.add(i)
        rows.append((i, " \n ".join([" ".join(text[:9]), " ".join(text[9:])])))
    copied = next(i for i, text in rows if i not in planted and len(text.split()) >= 50)
    rows += [(400, None), (401, ""), (None, rows[copied][1]), (402, "same " * 5000)]
    found = find_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found} | {r.source_id for r in found} == planted | {402, None, copied}
    assert all(r.end_word - r.start_word >= 50 for r in found)
    assert find_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_chains_follow_order_in_both_texts():
    assert best_chains([(0, 100), (10, 110), (20, 120), (15, 5)])[0] == [(0, 100), (10, 110), (20, 120)]


def test_edited_passages_are_found(spark):
    rng = random.Random(11)
    rows, pairs = [], []
    for length, one_in in itertools.product((60, 100, 200), (8, 6)):
        for _ in range(60):
            passage = words(rng, length)
            changed = list(passage)
            for at in rng.sample(range(length), length // one_in):
                changed[at] = words(rng, 1)[0]
            pairs.append((len(rows), len(rows) + 1))
            for text in (passage, changed):
                rows.append((len(rows), " ".join(words(rng, 80) + text + words(rng, 80))))
    found = {tuple(sorted((r.doc_id, r.source_id))) for r in find_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found <= set(pairs)
    for first in range(0, len(pairs), 60):
        assert len(found & set(pairs[first:first + 60])) >= 54


def test_passage_whose_parts_stand_in_earlier_documents_is_found(spark):
    rng = random.Random(12)
    rows, pairs = [], set()
    for n in range(0, 200, 4):
        halves = words(rng, 40), words(rng, 40)
        pairs.add((n + 2, n + 3))
        for text in (*halves, halves[0] + halves[1], halves[0] + halves[1]):
            rows.append((len(rows), " ".join(words(rng, 60) + text + words(rng, 60))))
    found = {tuple(sorted((r.doc_id, r.source_id))) for r in find_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()}
    assert found == pairs


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(60)]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (None, [1.0])]
    df = spark.createDataFrame(vectors + odd + vectors[:1], "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 360, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(df, df.where("vec_id % 20 = 0"), 20).collect())) == want
    assert top_k(df.limit(0), df, 20).count() == 0


def test_mixture_reaches_its_shares_and_keeps_good_documents(spark):
    rng = random.Random(5)
    kinds = {"good": words(rng, 50), "bad": words(rng, 50)}
    rows = [(i, " ".join(rng.choices(kinds["bad" if i % 4 == 0 else "good"], k=80))) for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None)], DOCS)
    labels = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(400)] + [(1, None), (7777, "good")],
                                   "doc_id long, domain string").where("domain is not null")
    mixture = Mixture({"good": 0.9, "bad": 0.1}, always=("good",))
    path = tokenizer_file("word_bpe_49k.json")
    mixed = mix_documents(docs, labels, mixture, path).collect()
    tokens = {d: sum(r.rate * r.n_tokens * r.membership[d] for r in mixed) for d in mixture.shares}
    assert tokens["good"] / sum(tokens.values()) == pytest.approx(0.9, abs=0.01)
    assert all(r.copies >= 1 for r in mixed if r.doc_id % 4 and r.doc_id < 800)
    assert all((r.membership["bad"] > 0.5) == (r.doc_id % 4 == 0) for r in mixed if 400 <= r.doc_id < 800)
    assert mix_documents(docs, labels.limit(0), mixture, path).count() == 801
    assert mix_documents(docs.limit(0), labels, mixture, path).count() == 0


def test_many_small_memberships_count_towards_the_shares(spark):
    exact = np.array([[0.996, 0.004]] * 1000 + [[0.0, 1.0]] * 100)
    rounded = np.round(exact, 2)
    members = spark.createDataFrame([(r.tolist(), 0.0, 100, (100 * e).tolist()) for r, e in zip(rounded, exact)],
                                    "membership array<double>, least double, n_tokens long, expected array<double>")
    steps = fit_steps(members, ["good", "toxic"], Mixture({"good": 0.91, "toxic": 0.09}))
    tokens = rates_of(rounded, np.zeros(len(rounded)), 4.0, steps) @ exact
    assert tokens[1] / tokens.sum() == pytest.approx(0.09, abs=0.001)


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda m, d=1: datetime(2025, m, d)
    changes = spark.createDataFrame(
        [("b", "bad.com", "add", day(1)), ("b", "bad.com", "remove", day(2)), ("b", "Bad.com.", "add", day(3)),
         ("allow", "ok.bad.com", "add", day(1)), (None, None, "add", None)],
        "list string, place string, action string, changed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "https://u:p@X.Bad.com:80/a", day(1)), (2, "http://bad.com.", day(2)), (3, "http://bad.com/", day(3, 5)),
         (4, "http://a.ok.bad.com/", day(1, 5)), (5, None, None), (6, "no url", day(1)), (7, "http://notbad.com", day(1))],
        "page_id long, url string, fetched_at timestamp")
    blocked = {r.page_id: r.blocked for r in judge_captures(captures, changes).collect()}
    assert blocked == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False, 7: False}
    assert judge_captures(captures, changes.limit(0)).where("blocked").count() == 0
    assert judge_captures(captures.limit(0), changes).count() == 0
