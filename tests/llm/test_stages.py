"""The stages of the corpus pipeline, each on a few documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages
from tests.llm.test_corpus import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(id_, text, "en", "web", len(text or "")) for id_, text in rows], DOCS)


def test_documents_without_id_are_judged_by_their_own_text(spark, folder):
    good, other = (" ".join(words(random.Random(seed), 80)) for seed in (1, 2))
    docs = documents(spark, [(None, good), (None, "too short"), (None, None), (5, other), (5, "short too")])
    kept = stages.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([good, other])


def test_one_document_of_each_class_stays(spark, folder):
    text = words(random.Random(3), 200)
    near = " ".join(text[:-2] + ["other", "end"])
    clean = " ".join(words(random.Random(4), 200))
    docs = documents(spark, [(1, " ".join(text)), (2, near), (3, " ".join(text)), (None, clean), (None, clean), (4, None)])
    kept = stages.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert len(left) == 3 and left.count(clean) == 1 and left.count(None) == 1


def test_credentials_are_hidden_and_characters_counted_anew(spark, folder):
    # An invented password.
    docs = documents(spark, [(None, "password=abcdef123 rest"), (1, "plain"), (2, None)])
    hidden = {r.doc_id: (r.text, r.n_chars) for r in stages.hide_credentials(spark, docs, folder).collect()}
    assert hidden == {None: ("[credential] rest", 17), 1: ("plain", 5), 2: (None, 0)}


def test_mixing_decides_for_each_text_of_an_id_and_packing_takes_all(spark, folder):
    rng = random.Random(6)
    kinds = [words(rng, 60), words(rng, 60)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=80))) for i in range(40)]
    rows += [(None, " ".join(rng.choices(kinds[i % 2], k=80))) for i in range(200)]
    docs = documents(spark, rows)
    mixed = stages.mix_domains(spark, docs, folder)
    assert mixed.columns == docs.columns
    left = [r.text for r in mixed.collect()]
    is_good = lambda text: text.split()[0] in kinds[1]
    assert {t for _, t in rows if is_good(t)} <= set(left)
    assert sum(not is_good(t) for t in set(left)) < 60
    packed = stages.pack_sequences(spark, mixed, folder)
    assert packed.where("piece = 0").count() == len(left)
