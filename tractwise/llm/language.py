"""Document language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled excerpts and is a few kilobytes in size.
At inference time, tasks split each text into windows, classify every byte and average the
probabilities. No text is shuffled.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arrays import iter_row_slices
from tractwise.llm.batches import (
    add_batch_columns,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tractwise.llm.columns import get_column, text_or_empty, unique_column_name
from tractwise.llm.gru import ByteGru
from tractwise.llm.learning import Adam
from tractwise.runtime import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\pL"
_EXCERPT_CHARS = 256
_MIN_SAMPLE_SIZE = 100
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Increase ``width`` and ``steps`` for many or similar languages.

    ``max_examples`` limits the number of labelled training rows; each contributes one excerpt of up
    to 256 characters. ``window`` is the input sequence length in bytes.
    """

    max_examples: int = 20_000
    width: int = 8
    window: int = 64
    steps: int = 300
    batch: int = 128
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained network and the ``languages`` that its label indices map to."""

    languages: tuple[str, ...]
    network: ByteGru
    window: int

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language and its probability for each text."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        valid_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and len(valid_indices):
            probabilities = self.pooled(to_utf8_bytes(texts.take(valid_indices)))
            labels[valid_indices] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_indices] = probabilities.max(axis=1).round(4)
        return labels.tolist(), scores

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean-pool the per-byte language probabilities of each text. Texts must be non-empty."""
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // self.window)
        padded = b"".join(
            text.ljust(n * self.window) for text, n in zip(texts, window_counts)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, self.window)
        remaining_bytes = (
            lengths.repeat(window_counts)
            - concat_ranges(np.zeros_like(window_counts), window_counts) * self.window
        )

        sums = np.empty((len(windows), len(self.languages)))
        for rows in iter_row_slices(len(windows), 1, _WINDOWS_PER_BATCH):
            probabilities = self.network.probabilities(windows[rows])
            probabilities *= (
                np.arange(self.window)[:, None, None] < remaining_bytes[rows]
            )
            sums[rows] = probabilities.sum(axis=0).T
        return (
            np.add.reduceat(sums, lengths_to_offsets(window_counts)[:-1])
            / lengths[:, None]
        )


def fit_language_id_model(
    labelled: DataFrame,
    label: str = "lang",
    text: str = "text",
    training: Training = Training(),
) -> LanguageIdModel:
    """Train a model on rows with a non-null ``label`` and at least one letter in ``text``.

    Examples are sampled by text hash and roughly balanced across languages, so the model does not
    depend on row order or partitioning. Identical excerpts with the same label are deduplicated.
    If no rows qualify, the model has no languages.
    """
    examples = _sample_examples(labelled, label, text, training)
    languages, labels = np.unique([row.label for row in examples], return_inverse=True)
    rng = np.random.default_rng(training.seed)
    network = ByteGru.untrained(len(languages), training.width, rng)
    if examples:
        _train(network, [bytes(row.excerpt) for row in examples], labels, training, rng)
    return LanguageIdModel(tuple(languages.tolist()), network, training.window)


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to the columns in ``keep``.

    Predictions use the full text and no other column. Null texts and texts without letters get
    ``und`` and a score of 0, as do all texts if the model has no languages. Ties are broken
    alphabetically.
    """
    return add_batch_columns(
        docs, text, "lang_pred string, score double", model.predict, keep
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Undetermined texts are always dropped.
    Matching rows are returned unchanged.
    """
    allowed_languages = set(model.languages if wanted is None else wanted) - {
        UNDETERMINED
    }

    def compute_filter_mask(texts: pa.Array) -> list[list[bool]]:
        predictions = zip(*model.predict(texts))
        return [
            [
                language in allowed_languages and bool(score >= min_score)
                for language, score in predictions
            ]
        ]

    flag_col = unique_column_name(docs.columns)
    return (
        add_batch_columns(docs, text, f"{flag_col} boolean", compute_filter_mask)
        .filter(flag_col)
        .drop(flag_col)
    )


def _sample_examples(
    labelled: DataFrame, label: str, text: str, training: Training
) -> list:
    """Sample up to ``max_examples`` rows of ``label`` and ``excerpt`` in a deterministic order."""
    candidates = labelled.select(
        get_column(labelled, label).cast("string").alias("label"),
        text_or_empty(labelled, text).alias("text"),
    ).filter("label IS NOT NULL")
    label_counts = (
        candidates.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    text_hash = F.xxhash64("text", F.lit(training.seed))
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)))
        + 1
    )
    # Expected rank of a row within its language. Filtering on it keeps the top-k merge small.
    priority = F.shiftrightunsigned(text_hash, 11) / (1 << 53) * F.col("n")
    quota = max(_MIN_SAMPLE_SIZE, 2 * training.max_examples / max(1, len(label_counts)))
    counts_df = create_literal_df(
        candidates.sparkSession, label_counts, "label string, n long"
    )
    return (
        candidates.join(F.broadcast(counts_df), "label")
        .filter((priority <= quota) & F.col("text").rlike(_LETTER_PATTERN))
        .select(
            "label",
            F.substring("text", start.cast("int"), _EXCERPT_CHARS)
            .cast("binary")
            .alias("excerpt"),
            priority.alias("priority"),
        )
        .distinct()
        .orderBy("priority", "label", "excerpt")
        .limit(training.max_examples)
        .repartition(1)
        .sortWithinPartitions("priority", "label", "excerpt")
        .collect()
    )


def _train(
    network: ByteGru,
    excerpts: list[bytes],
    labels: np.ndarray,
    training: Training,
    rng: np.random.Generator,
) -> None:
    """Train the network on random windows of the excerpts, sampling languages uniformly."""
    window_size = training.window
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    offsets = lengths_to_offsets(np.maximum(lengths, window_size))
    data = np.frombuffer(
        b"".join(excerpt.ljust(window_size) for excerpt in excerpts), np.uint8
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (training.steps, training.batch),
        p=sample_weights / sample_weights.sum(),
    )

    optimiser = Adam(network.weights, training.rate, training.steps)
    for indices in batches:
        positions = rng.integers(np.maximum(lengths[indices] - window_size, 0) + 1)[
            :, None
        ] + np.arange(window_size)
        windows = data[offsets[indices, None] + positions]
        mask = positions < lengths[indices, None]
        optimiser.update(network.gradients(windows, labels[indices], mask))
