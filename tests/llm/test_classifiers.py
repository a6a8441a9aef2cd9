"""Trained models: exact inference on small chains, and accuracy on documents kept out."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from runnel.llm import crf, language, quality, queries, toxicity
from runnel.sources.tables import read_table


def test_marginals_match_all_label_sequences():
    draw = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 4])
    scores, moves = draw.normal(size=(8, 3)), draw.normal(size=(3, 3))
    got, start = crf.marginals(scores, lengths, moves), 0
    for size in lengths:
        want = np.zeros((size, 3))
        for path in itertools.product(range(3), repeat=int(size)):
            chance = np.exp(sum(scores[start + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                want[i, k] += chance
        if size:
            np.testing.assert_allclose(got[start : start + size], want / want.sum(axis=1, keepdims=True))
        start += size


@pytest.mark.parametrize(
    "job,label,least", [(queries.document_toxicity, "toxic", 0.93), (queries.document_quality, "quality", 0.93)]
)
def test_labels_of_documents_kept_out(spark, sf01, job, label, least):
    found = job(spark, sf01).where("held_out").join(read_table(spark, sf01, "labels"), "doc_id").collect()
    assert len(found) > 50 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == r[label] for r in found]) >= least


def test_languages_of_documents_kept_out(spark, sf01):
    found = queries.document_language(spark, sf01).where("held_out").join(read_table(spark, sf01, "documents"), "doc_id").collect()
    known = [r for r in found if r.lang and r.lang_pred != "und"]
    assert len(known) > 200 and np.mean([r.lang == r.lang_pred for r in known]) >= 0.97


def test_words_of_a_text_that_switches():
    english = ["the cat and the dog went to the sea with the ship"] * 30
    german = ["der hund und die katze gingen nicht mit dem schiff auf das meer"] * 30
    model = language.fit(english + german, ["en"] * 30 + ["de"] * 30)
    assert model.word_languages("the cat went to der hund und das schiff") == ["en"] * 4 + ["de"] * 5
    assert model.predict([None, "", "12 !", "\N{GRINNING FACE}"])[0] == ["und"] * 4


def test_toxic_word_in_a_long_text():
    # the insult is made up for the test
    clean = [f"a calm day number {i} at the sea" for i in range(60)]
    model = toxicity.fit(clean + [t + " you blorkhead" for t in clean], [0] * 60 + [1] * 60)
    scores = model.scores([None, "", "a calm sea " * 2_000, "a calm sea " * 2_000 + "BLORKHEAD", "blorkhead"])
    assert (scores >= 0.5).tolist()[2:] == [False, True, True]


def test_models_without_examples():
    for score in (toxicity.fit([], []).scores, quality.fit([], []).scores):
        assert all(0 <= s <= 1 for s in score([None, "", "a\nb"])) and len(score([])) == 0
    assert language.fit([], []).predict(["a"])[0] == ["und"]


def test_toxicity_learns_from_long_texts_or_finds_nothing_toxic(spark):
    calm, angry = "a quiet walk by the sea ", "you horrible nasty fool "  # made up for the test
    docs = spark.createDataFrame([(i, (angry if i % 2 else calm) * 40) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, max_chars=200)  # shorter than any text
    assert {r.doc_id: r.score > 0.5 for r in toxicity.with_toxicity(docs, model).collect()} == {i: i % 2 == 1 for i in range(40)}
    untaught = toxicity.train(docs, labels.limit(0))
    assert toxicity.with_toxicity(docs, untaught).where("score >= 0.01").count() == 0


def test_rare_languages_are_learned(spark):
    texts = [(i, "the cat went to the sea", "en") for i in range(300)] + [(300 + i, "der hund ging nicht an das meer", "de") for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(docs, docs.select("doc_id", "lang"), rows=10)
    assert model.languages == ["de", "en"]
