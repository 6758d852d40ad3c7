"""Score documents by pseudo-likelihood under a masked language model trained on the corpus.

Each word is masked in turn and predicted from its left and right context, and the log-probabilities
are summed (see Salazar et al., "Masked Language Model Scoring", 2020). Both vocabulary building and
training use the full corpus: the text is hash-partitioned into shards of bounded size, each task
runs gradient descent on one shard, and the weights are averaged by tree reduction after each round.

The network predicts a token, which is either a frequent word or the suffix of a rare word. Rare
words are then scored by their relative frequency within the suffix token, so every word gets its
own probability. The rare-word counts grow with the corpus and stay in a DataFrame. Only the token
vocabulary and one network, both of fixed size, are collected to the driver.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.arrays import as_lists
from tractwise.functions.schema import quoted
from tractwise.llm.batches import (
    add_batch_columns,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_utf8_bytes,
)
from tractwise.llm.columns import (
    non_conflicting_names,
    text_or_empty,
    unique_column_name,
)
from tractwise.llm.learning import Adam
from tractwise.llm.window_network import WindowNetwork
from tractwise.llm.words import Words
from tractwise.operators.joins import lookup_join
from tractwise.operators.reduction import FAN_IN
from tractwise.runtime import materialize, ship_package

_SUFFIX_BYTES = 3
_CHUNK_TOKENS = 1024
_WORD_COUNT_SLICE_BYTES = 4 << 20
_SCORE_COLUMNS = ("n_tokens", "log_likelihood", "perplexity", "token_perplexity")


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters.

    The vocabulary has ``groups`` squared tokens. A quarter of them represent rare words by suffix,
    and the rest represent the most frequent words. Each of the ``epochs`` is one pass over the
    corpus, split into ``rounds`` rounds, with about ``shard_tokens`` tokens per task.
    """

    groups: int = 64
    radius: int = 2
    embedding: int = 12
    hidden: int = 24
    epochs: int = 1
    rounds: int = 4
    shard_tokens: int = 1 << 20
    batch: int = 4096
    rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.groups < 256:
            raise ValueError("Tokens are kept in 16 bits, so use from 2 to 255 groups")


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of ``size`` tokens: one per word hash in ``frequent``, then suffix tokens."""

    frequent: np.ndarray
    size: int

    def tokenize(self, words: Words, padding: int) -> tuple[np.ndarray, ...]:
        """Encode all texts as one token array, with ``padding`` boundary tokens around each text.

        Returns the tokens, each text's start offset and token count, and each word's hash.
        """
        hashes = words.hashes()
        word_ids = pc.index_in(hashes, pa.array(self.frequent)).fill_null(-1).to_numpy()
        suffix_ids = _suffix_tokens(words, self.size)
        counts = np.diff(words.offsets)
        starts = lengths_to_offsets(counts + padding) + padding
        tokens = np.full(starts[-1], self.size, np.uint16)
        tokens[concat_ranges(starts[:-1], counts)] = np.where(
            word_ids < 0, suffix_ids, word_ids
        )
        return tokens, starts[:-1], counts, hashes.view(np.int64)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network with its vocabulary and corpus token counts.

    ``rare_words`` holds the count ``n`` of each out-of-vocabulary ``word`` hash.
    """

    lexicon: Lexicon
    network: WindowNetwork
    token_counts: np.ndarray
    rare_words: DataFrame


def fit_masked_model(
    corpus: DataFrame, text: str = "text", training: Training = Training()
) -> MaskedLanguageModel:
    """Train a masked language model on every word in the corpus.

    Duplicate texts count towards the vocabulary but are deduplicated for training. Words are split
    on ASCII whitespace with A-Z lowercased, and frequency ties are broken by word hash. The model
    is independent of row order and partitioning. A corpus with no words gives an untrained model.
    """
    ship_package(corpus.sparkSession)
    texts = corpus.select(text_or_empty(corpus, text).alias("text"))
    lexicon, counts, rare_words = _count_words(texts, training.groups**2)
    shape = training.radius, training.embedding, training.hidden
    network = WindowNetwork.untrained(
        counts, *shape, np.random.default_rng(training.seed)
    )

    chunks = materialize(_pieces(texts, lexicon, training.radius).distinct())
    num_shards = max(
        1, math.ceil(counts.sum() / training.rounds / training.shard_tokens)
    )
    for epoch in range(training.epochs):
        chunk_hash = F.xxhash64("piece", F.lit(epoch), F.lit(training.seed))
        bucketed = chunks.withColumn(
            "lot", F.pmod(chunk_hash, F.lit(training.rounds * num_shards)).cast("int")
        )
        for first_bucket in range(0, training.rounds * num_shards, num_shards):
            round_chunks = bucketed.filter(
                F.col("lot").between(first_bucket, first_bucket + num_shards - 1)
            )
            network = _train_round(
                network,
                round_chunks.repartitionById(num_shards, "lot"),
                num_shards,
                training,
            )
    return MaskedLanguageModel(lexicon, network, counts, rare_words)


def score_documents(
    docs: DataFrame,
    model: MaskedLanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score each document and return the ``keep`` columns along with the scores.

    Adds ``n_tokens``, ``log_likelihood``, ``perplexity`` and ``token_perplexity``.

    The log-likelihood sums the natural log of each word's probability given its context: the
    probability of its token times the word's share of that token's count. Each suffix token gets
    one pseudocount to cover unseen words. Perplexity is ``exp(-log_likelihood / n_tokens)``; token
    perplexity uses only the token probabilities, so it evaluates the network alone. Null texts and
    texts with no words get 0, 0 and null perplexities. Each row is scored independently.
    """
    keep_cols = non_conflicting_names(
        docs.columns if keep is None else keep, _SCORE_COLUMNS
    )
    scores_col = unique_column_name(docs.columns)
    # Alias the passthrough columns by position to avoid collisions with intermediate columns.
    aliases = {f"c{i}": name for i, name in enumerate(keep_cols)}
    scored = materialize(
        _score_tokens(docs, model, text, scores_col, keep_cols).select(
            *(F.col(quoted(name)).alias(alias) for alias, name in aliases.items()),
            F.monotonically_increasing_id().alias("row"),
            f"{scores_col}.*",
        )
    )
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_counts = lookup_join(rare_words, model.rare_words, "word")
    log_count_sums = rare_counts.groupBy("row").agg(F.sum(F.log("n")).alias("words"))
    log_likelihood = (
        F.col("tokens") + F.coalesce("words", F.lit(0.0)) - F.col("endings")
    )
    perplexities = [
        F.exp(F.try_divide(-log_prob, "n_tokens"))
        for log_prob in (log_likelihood, F.col("tokens"))
    ]
    return (
        scored.drop("rare")
        .join(log_count_sums, "row", "left")
        .select(*aliases, "n_tokens", log_likelihood, *perplexities)
        .toDF(*keep_cols, *_SCORE_COLUMNS)
    )


def _score_tokens(
    docs: DataFrame,
    model: MaskedLanguageModel,
    text: str,
    output_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, a struct of ``n_tokens``, the ``rare`` word hashes and two log sums.

    ``tokens`` sums the token log-probabilities, and ``endings`` sums the smoothed log counts of the
    rare words' suffix tokens.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network, np.log1p(model.token_counts))
    )

    def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
        lexicon, network, log_counts = broadcast_model.value
        tokens, starts, counts, hashes = lexicon.tokenize(
            Words.of(to_utf8_bytes(texts)), network.radius
        )
        positions = concat_ranges(starts, counts)
        text_ids = np.arange(len(texts)).repeat(counts)
        log_probs = network.log_probabilities(tokens, positions)
        rare_indices = np.flatnonzero(tokens[positions] >= len(lexicon.frequent))
        suffix_log_counts = log_counts[tokens[positions[rare_indices]]]
        fields = {
            "n_tokens": counts,
            "rare": as_lists(
                text_ids[rare_indices], pa.array(hashes[rare_indices]), len(texts)
            ),
            "tokens": np.bincount(text_ids, log_probs, len(texts)).astype(float),
            "endings": np.bincount(
                text_ids[rare_indices], suffix_log_counts, len(texts)
            ).astype(float),
        }
        yield pa.record_batch(fields).to_struct_array()

    schema = f"{output_col} struct<n_tokens: long, rare: array<long>, tokens: double, endings: double>"
    return add_batch_columns(docs, text, schema, score_batch, keep)


def _suffix_tokens(words: Words, vocab_size: int) -> np.ndarray:
    """Hash each word's suffix to a token ID in the last quarter of the vocabulary."""
    return (
        vocab_size
        - 1
        - (words.ending_hashes(_SUFFIX_BYTES) % (vocab_size // 4)).astype(np.int32)
    )


def _count_words(
    texts: DataFrame, vocab_size: int
) -> tuple[Lexicon, np.ndarray, DataFrame]:
    """Return the lexicon, the token counts and the counts of out-of-vocabulary words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _WORD_COUNT_SLICE_BYTES):
            words = Words.of(to_utf8_bytes(batch["text"]))
            encoded = pc.dictionary_encode(words.hashes().view(np.int64))
            indices = encoded.indices.to_numpy()
            suffix_ids = np.empty(len(encoded.dictionary), np.int32)
            suffix_ids[indices] = _suffix_tokens(words, vocab_size)
            columns = {
                "word": encoded.dictionary,
                "ending": suffix_ids,
                "n": np.bincount(indices),
            }
            yield pa.record_batch(columns)

    word_counts = materialize(
        texts.mapInArrow(count_partition, "word long, ending int, n long")
        .groupBy("word")
        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    )
    frequent = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(vocab_size - vocab_size // 4)
        .toArrow()
    )
    vocab_words = texts.sparkSession.createDataFrame(frequent.select(["word"]))
    rare_words = word_counts.join(F.broadcast(vocab_words), "word", "left_anti")
    suffix_counts = rare_words.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size)
    counts[: frequent.num_rows] = frequent["n"].to_numpy()
    counts[suffix_counts["ending"].to_numpy()] = suffix_counts["n"].to_numpy()
    return (
        Lexicon(frequent["word"].to_numpy().view(np.uint64), vocab_size),
        counts,
        rare_words.drop("ending"),
    )


def _pieces(texts: DataFrame, lexicon: Lexicon, radius: int) -> DataFrame:
    """Split texts into bounded token chunks (``piece``), each with context on both sides."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, starts, counts, _ = lexicon.tokenize(
                Words.of(to_utf8_bytes(batch["text"])), radius
            )
            chunks = [
                tokens[
                    chunk_start
                    - radius : min(chunk_start + _CHUNK_TOKENS, end)
                    + radius
                ].tobytes()
                for start, end in zip(starts, starts + counts)
                for chunk_start in range(start, end, _CHUNK_TOKENS)
            ]
            yield pa.record_batch({"piece": pa.array(chunks, pa.binary())})

    return texts.mapInArrow(chunk_partition, "piece binary")


def _train_round(
    network: WindowNetwork, chunks: DataFrame, num_shards: int, training: Training
) -> WindowNetwork:
    """Train a copy of the network per partition and average the copies, weighted by token count."""
    broadcast_network = chunks.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := sorted(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            shard = rows[0][1] % num_shards
            local_network = deepcopy(broadcast_network.value)
            num_tokens = _train_epoch(
                local_network, [chunk for chunk, _ in rows], training
            )
            weighted_sums = {
                name: value * num_tokens
                for name, value in local_network.weights.items()
            }
            yield from _build_shard_summary(
                shard, num_tokens, weighted_sums
            ).to_batches()

    def merge_summaries(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard").to_pydict()
        partials = list(map(pickle.loads, group["totals"]))
        weighted_sums = {
            name: sum(partial[name] for partial in partials) for name in partials[0]
        }
        return _build_shard_summary(
            group["shard"][0] // FAN_IN, sum(group["seen"]), weighted_sums
        )

    schema = "shard long, seen long, totals binary"
    summaries = chunks.mapInArrow(train_partition, schema)
    for _ in range(math.ceil(math.log(num_shards, FAN_IN))):
        with_parent = summaries.withColumn("parent", F.floor(F.col("shard") / FAN_IN))
        summaries = with_parent.groupBy("parent").applyInArrow(merge_summaries, schema)
    merged = summaries.toArrow()
    broadcast_network.unpersist()
    if not merged.num_rows:
        return network
    (summary,) = merge_summaries(merged).to_pylist()
    mean_weights = {
        name: value / summary["seen"]
        for name, value in pickle.loads(summary["totals"]).items()
    }
    return replace(network, weights=mean_weights)


def _build_shard_summary(shard: int, num_tokens: int, weighted_sums: dict) -> pa.Table:
    return pa.table(
        {
            "shard": [shard],
            "seen": [num_tokens],
            "totals": [pickle.dumps(weighted_sums)],
        }
    )


def _train_epoch(
    network: WindowNetwork, chunks: list[bytes], training: Training
) -> int:
    """Train in place, masking each token once in random order. Return the masked token count."""
    tokens = np.frombuffer(b"".join(chunks), np.uint16)
    sizes = np.array([len(chunk) // tokens.itemsize for chunk in chunks])
    positions = concat_ranges(
        lengths_to_offsets(sizes)[:-1] + network.radius, sizes - 2 * network.radius
    )
    np.random.default_rng(training.seed).shuffle(positions)
    batches = np.array_split(positions, math.ceil(len(positions) / training.batch))
    optimiser = Adam(network.weights, training.rate, len(batches))
    for batch in batches:
        optimiser.update(network.gradients(tokens, batch))
    return len(positions)
