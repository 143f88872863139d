"""Test GRU gradients and language identification, including held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from startgate.llm import gru, language, queries
from startgate.llm.language import LanguageModel, Training
from tests.llm.corpora import make_documents_df, read_sample_rows, make_partitioned_df

# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES_BY_LANGUAGE = {
    "fore": ["abc", "def"],
    "back": ["cba", "fed"],
    "other": ["жу", "юз"],
}
FAST_TRAINING_CONFIG = Training(steps=60)


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def create_labelled_df(spark, rows):
    return make_partitioned_df(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def examples():
    rows = [
        (generate_text(lang, 40, seed), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(20)
    ]
    return rows + [
        (None, "none"),
        ("", "none"),
        ("12 34", "none"),
        ("abc", None),
        rows[0],
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return LanguageModel.fit(create_labelled_df(spark, examples), FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 4, 2, rng))
    )
    segments = gru.Segments.cut(
        rng.integers(5, size=20).astype(np.uint8),
        np.array([0, 7, 17]),
        np.array([7, 4, 1]),
    )
    labels = np.array([0, 2, 1])
    _, gradients = gru.loss_and_gradient(network, segments, labels)
    for weights, gradient in zip(network, gradients):
        perturbation = rng.normal(size=weights.shape) * 1e-6
        losses = []
        for step in (1, -2, 1):
            weights += step * perturbation
            losses.append(gru.loss_and_gradient(network, segments, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_classifies_unseen_texts_by_byte_order(spark, model):
    langs = list(SYLLABLES_BY_LANGUAGE) * 10
    rows = [(n, generate_text(lang, 3 + n, 100 + n)) for n, lang in enumerate(langs)]
    predictions = (
        language.identify_languages(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == langs
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_probabilities_use_full_text_and_are_independent_of_batch(model):
    texts = [
        generate_text("fore", 5_000) + generate_text("back", 45_000),
        "abc",
        generate_text("other", 30),
    ]
    batch_probs = model.probabilities(pa.array(texts))
    assert batch_probs[0, model.languages.index("back")] == pytest.approx(0.9, abs=0.03)
    np.testing.assert_allclose(batch_probs.sum(axis=1), 1, rtol=1e-5)
    np.testing.assert_allclose(
        batch_probs[1], model.probabilities(pa.array(["abc"]))[0], atol=1e-5
    )


def test_drops_undetermined_and_mixed_language_texts(spark, model):
    mixed_text = (
        generate_text("fore", 400)
        + generate_text("back", 400)
        + generate_text("other", 300)
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! 😀"),
            (4, mixed_text),
            *[(None, generate_text("back", 9))] * 2,
        ],
    )
    predictions = (
        language.identify_languages(docs_df, model)
        .filter("doc_id <= 3")
        .select("lang_pred", "score")
        .collect()
    )
    assert list(map(tuple, predictions)) == [("und", 0.0)] * 3
    assert (
        language.drop_unidentified(docs_df, model).collect()
        == docs_df.filter("doc_id IS NULL").collect()
    )


def test_training_is_independent_of_example_order(spark, examples, model):
    retrained_model = LanguageModel.fit(
        create_labelled_df(spark, examples[::-1]).repartition(5), FAST_TRAINING_CONFIG
    )
    assert (
        retrained_model.languages
        == model.languages
        == tuple(sorted(SYLLABLES_BY_LANGUAGE))
    )
    np.testing.assert_array_equal(
        retrained_model.network.from_state, model.network.from_state
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    untrained_model = LanguageModel.fit(create_labelled_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "abc"), (2, "1")])
    assert {
        row.lang_pred
        for row in language.identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.drop_unidentified(docs_df, untrained_model).collect()
    ] == [1]
    assert language.identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
