import zlib

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match
from tractwise.llm import queries
from tractwise.llm.gru import ByteGru
from tractwise.llm.language import (
    Training,
    fit_language_id_model,
    identify_languages,
    filter_by_language,
)

FAST_TRAINING = Training(max_examples=30, window=16, steps=60, batch=32)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["en"] * 95 + ["fr"] * 5
    texts = [generate_text(seed, lang=lang) for seed, lang in enumerate(languages)]
    return documents(
        spark, [*texts, None, "12", "xyz"], lang=[*languages, "de", "es", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_id_model(labelled, training=FAST_TRAINING)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru.untrained(3, 4, rng)
    windows = rng.integers(0, 9, (5, 7), np.uint8)
    labels = rng.integers(0, 3, 5)
    mask = rng.random((5, 7)) < 0.8

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[:, labels, np.arange(5)])[
            mask.T
        ].mean()

    assert_gradients_match(
        network, compute_loss, lambda: network.gradients(windows, labels, mask)
    )


def test_byte_prediction_uses_bidirectional_context():
    network = ByteGru.untrained(2, 4, np.random.default_rng(0))
    middle_byte_probs = network.probabilities(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8)
    )[1, 0]
    assert len(set(middle_byte_probs)) == 3


def test_training_includes_rare_language_and_is_independent_of_partitioning(
    labelled, model
):
    repartitioned_model = fit_language_id_model(
        labelled.repartition(5), training=FAST_TRAINING
    )
    assert model.languages == repartitioned_model.languages == ("en", "fr")
    assert np.array_equal(
        model.network.weights["input"], repartitioned_model.network.weights["input"]
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mostly_french = generate_text(200, 2_000) + " " + generate_text(201, 60_000, "fr")
    texts = [
        None,
        "",
        "12 + 3 😀",
        generate_text(202),
        generate_text(202),
        mostly_french,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 3, 3, 4]), "Score"
    )
    predictions_df = identify_languages(docs, model)
    _, languages, scores = zip(*rows(predictions_df, "doc_id", "lang_pred", "score"))
    assert languages == ("und", "und", "und", "en", "en", "fr")
    assert scores[:3] == (0, 0, 0) and all(0.8 < score <= 1 for score in scores[3:])
    assert_conflicting_columns_preserved(predictions_df)

    english_df = filter_by_language(docs, model, wanted=["en"])
    assert english_df.columns == docs.columns and rows(english_df, "doc_id") == [
        (3,),
        (3,),
    ]


def test_predicts_undetermined_without_training_labels(spark, labelled):
    untrained_model = fit_language_id_model(labelled.limit(0))
    assert set(rows(identify_languages(labelled, untrained_model, keep=[]))) == {
        ("und", 0)
    }
    assert rows(identify_languages(labelled.limit(0), untrained_model)) == []


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_by_id = dict(
        rows(queries.read_documents(spark, medium_dir), "doc_id", "lang")
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels_by_id
    }
    assert {row.doc_id: row.held_out for row in predictions} == expected_held_out
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
