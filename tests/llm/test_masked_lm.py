import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    load_texts_by_id,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match
from tractwise.llm import queries
from tractwise.llm.masked_lm import Training, fit_masked_model, score_documents
from tractwise.llm.window_network import WindowNetwork

SMALL_TRAINING = Training(groups=6, rounds=2, shard_tokens=2000, batch=32, rate=0.05)


def counting(seed: int, words: int = 40) -> str:
    """Generate text of consecutive number tokens (mod 20) with occasional random jumps."""
    rng = random.Random(seed)
    number = seed
    tokens = []
    for _ in range(words):
        number = (number + 1 if rng.random() < 0.95 else rng.randrange(20)) % 20
        tokens.append(f"n{number}")
    return " ".join(tokens)


@pytest.fixture
def network() -> WindowNetwork:
    return WindowNetwork.untrained(np.arange(9.0), 2, 3, 5, np.random.default_rng(0))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [*map(counting, range(200)), counting(200, 3000), None, ""])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_model(corpus, training=SMALL_TRAINING)


def test_gradients_match_finite_differences(network):
    tokens = np.random.default_rng(1).integers(0, 9, 44, np.uint16)
    positions = np.arange(2, 42)
    assert_gradients_match(
        network,
        lambda: -network.log_probabilities(tokens, positions).mean(),
        lambda: network.gradients(tokens, positions),
    )


def test_masked_token_probabilities_sum_to_one(network):
    tokens = np.array([[9, 4, masked, 1, 7] for masked in range(9)], np.uint16).ravel()
    probabilities = np.exp(network.log_probabilities(tokens, np.arange(2, 45, 5)))
    assert probabilities.sum() == pytest.approx(1)


def test_unseen_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = counting(999, 300).split()
    docs = documents(
        spark, map(" ".join, (words, random.Random(0).sample(words, len(words))))
    )
    (_, ordered), (_, shuffled) = rows(
        score_documents(docs, model), "doc_id", "perplexity"
    )
    assert ordered < 2 and shuffled > 20


def test_partitioning_does_not_change_the_model(corpus, model):
    refitted = fit_masked_model(corpus.repartition(5), training=SMALL_TRAINING)
    for name, values in model.network.weights.items():
        assert np.array_equal(values, refitted.network.weights[name])


def test_edge_case_rows_get_well_defined_scores(spark, model):
    texts = [None, " \n", "N1 n2", "N1 n2", "never seen 😀", counting(0, 300_000)]
    docs = documents(spark, texts, doc_id=[None, 1, 2, 2, 3, 4])
    scored = score_documents(with_conflicting_columns(docs, "Perplexity"), model)
    actual = [
        row[1:]
        for row in rows(scored, "doc_id", "n_tokens", "log_likelihood", "perplexity")
    ]
    assert actual[:2] == [(0, 0, None)] * 2 and actual[2] == pytest.approx(
        actual[3], rel=1e-5
    )
    assert [n for n, *_ in actual[2:]] == [2, 2, 3, 300_000]
    assert all(
        p == pytest.approx(math.exp(-log_likelihood / n))
        for n, log_likelihood, p in actual[2:]
    )
    assert_conflicting_columns_preserved(scored)


def test_rare_words_split_suffix_probability_by_frequency(spark, either_size):
    # These synthetic words share a suffix and have no vocabulary token of their own.
    rare_counts = {"a###": 6, "b###": 2, "c###": 1}
    texts = [" ".join(f"w{number}" for number in range(27))] * 7
    texts += [f"{word} " * count for word, count in rare_counts.items()]
    fitted = fit_masked_model(documents(spark, texts), training=SMALL_TRAINING)
    test_texts = [*rare_counts, "unseen###", "a### w1 a### b###", "c### w1 c### c###"]
    scored = rows(
        score_documents(documents(spark, test_texts), fitted),
        "doc_id",
        "log_likelihood",
    )
    *word_probs, common_prob, rare_prob = np.exp(
        [log_likelihood for _, log_likelihood in scored]
    )
    assert np.divide(word_probs, sum(word_probs)) == pytest.approx(
        [0.6, 0.2, 0.1, 0.1], rel=1e-4
    )
    assert common_prob / rare_prob == pytest.approx(6 * 6 * 2, rel=1e-4)

    tokens = np.array([36, 36, fitted.token_counts.argmax(), 36, 36], np.uint16)
    (suffix_prob,) = np.exp(fitted.network.log_probabilities(tokens, np.array([2])))
    assert sum(word_probs) == pytest.approx(suffix_prob, rel=1e-4)


def test_empty_corpus_yields_untrained_model(spark):
    untrained = fit_masked_model(documents(spark, []), training=SMALL_TRAINING)
    ((perplexity,),) = rows(
        score_documents(documents(spark, ["a b c"]), untrained), "perplexity"
    )
    assert perplexity == pytest.approx(36, rel=0.2)


def test_every_word_of_the_sample_corpus_is_scored(spark, small_dir):
    scored = rows(queries.pseudo_likelihoods(spark, small_dir))
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in load_texts_by_id(small_dir).items()
    }
    assert {doc_id: n for doc_id, n, *_ in scored} == word_counts
    assert 1 < np.median([token_perplexity for *_, token_perplexity in scored]) < 1000


def test_sample_corpus_perplexity_is_close_to_unigram_baseline(spark, small_dir):
    texts = [
        text.encode().lower().split() for text in load_texts_by_id(small_dir).values()
    ]
    counts = Counter(word for words in texts for word in words)
    median_log_count = np.median(
        [np.log([counts[word] for word in words]).mean() for words in texts]
    )
    scored = rows(queries.pseudo_likelihoods(spark, small_dir), "perplexity")
    assert np.median(scored) == pytest.approx(
        counts.total() / math.exp(median_log_count), rel=0.2
    )
