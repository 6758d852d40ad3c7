"""Judging documents by how much they resemble trusted ones, with built-in functions only.

Words and pairs of words are hashed into a fixed number of buckets. One pass counts them in the
trusted documents and in the whole corpus, which gives two multinomials. A document's score is its
log-likelihood ratio under the two, per n-gram (after Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). Only the bucket counts are shuffled.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.columns import (
    WHITESPACE,
    get_column,
    let,
    nest_columns,
    text_or_empty,
    unnest_columns,
    split_on_whitespace,
)
from tractwise.operators.joins import lookup_join
from tractwise.operators.splits import sample_by_hash_threshold
from tractwise.runtime import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Bounds the table of ratios, which travels with the plan.
MAX_BUCKET_BITS = 20


@dataclass(frozen=True)
class NgramRatios:
    """Per bucket, the log of its probability in trusted text over that in the raw corpus."""

    log_ratios: tuple[float, ...]

    def mean_over(self, grams: Column) -> Column:
        """The mean log-ratio over an array of n-gram hashes; 0 if it is empty."""
        # A JSON text folds into a single array constant, however many buckets there are.
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        mask = F.lit(len(self.log_ratios) - 1).cast("long")
        total = F.aggregate(
            grams, F.lit(0.0), lambda total, g: total + table[g.bitwiseAND(mask)]
        )
        return total / F.greatest(F.size(grams), F.lit(1))


def fit_ngram_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bucket_bits: int = 16,
    prior: float = 20.0,
    max_trusted: int = 500_000,
) -> NgramRatios:
    """Compare the documents whose ``key`` is listed in ``trusted`` with the whole ``corpus``.

    Of more than ``max_trusted`` keys, a hash picks that many, so that the texts need no shuffle to
    meet them. The raw counts cover every row, repeated or not. Each bucket is smoothed with
    ``prior`` neutral occurrences, so that thin evidence gives a ratio near 0. Without any trusted
    word all ratios are 0. Null keys are never trusted.
    """
    if not 0 <= bucket_bits <= MAX_BUCKET_BITS or prior <= 0:
        raise ValueError(
            f"Use at most {MAX_BUCKET_BITS} bucket bits and a positive prior"
        )
    keys = materialize(
        trusted.select(get_column(trusted, key).alias("name")).dropna().distinct()
    )
    if (listed := keys.count()) > max_trusted:
        keys = sample_by_hash_threshold(keys, max_trusted, listed)
    body = text_or_empty(corpus, text)
    texts = corpus.select(get_column(corpus, key).alias("key"), body.alias("text"))

    word = F.xxhash64("word")
    following = F.get("words", F.col("at") + 1)
    pair = F.when(following.isNotNull(), _hash_pair(word, F.xxhash64(following)))
    counts = (
        lookup_join(
            texts, keys.selectExpr("name AS key", "true AS trusted"), "key", "left"
        )
        .select("trusted", split_on_whitespace(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .filter("word IS NOT NULL")
        .select("trusted", F.stack(F.lit(2), word, pair).alias("gram"))
        .filter("gram IS NOT NULL")
        .groupBy(F.col("gram").bitwiseAND((1 << bucket_bits) - 1).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )

    log_ratios = [0.0] * (1 << bucket_bits)
    share = sum(row.trusted for row in counts) / max(1, sum(row.raw for row in counts))
    for row in counts if share else ():
        # The occurrence being scored is itself one of the raw ones, and is no evidence.
        ratio = (row.trusted / share + prior) / (row.raw - 1 + prior)
        log_ratios[row.bucket] = round(math.log(ratio), 6)
    return NgramRatios(tuple(log_ratios))


def score_quality(
    docs: DataFrame,
    ratios: NgramRatios,
    text: str = "text",
    min_log_ratio: float = -0.1,
) -> DataFrame:
    """Add each document's measures and whether it is ``kept``.

    * ``n_words``, and ``word_chars``, the code points in them.
    * ``n_symbols``: the characters among ``#*$%&|<>``.
    * ``n_dup_lines``: the lines with a word that equal an earlier line.
    * ``n_repeat_words``: the words in five-word windows that occur more than once.
    * ``base_failed``: there are under ten words, or over a fifth of them are such repeats.
    * ``log_ratio``: the length-normalised log-likelihood ratio; positive means like trusted text.
    * ``kept``: the base rules pass, and the ratio is ``min_log_ratio`` or more.

    Every row is judged by its own text alone, so equal texts get equal verdicts. Null and empty
    texts measure 0 throughout and fail the base rules.
    """

    def word_measures(words: Column) -> Column:
        def from_hashes(singles: Column, pairs: Column) -> Column:
            return F.struct(
                F.size(words).alias("n_words"),
                F.length(F.concat_ws("", words)).alias("word_chars"),
                _count_repeated_words(words, pairs).alias("n_repeat_words"),
                let(F.concat(singles, pairs), ratios.mean_over).alias("log_ratio"),
            )

        return let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda singles: let(
                _hash_pairs_at_distance(singles, 1),
                lambda pairs: from_hashes(singles, pairs),
            ),
        )

    # As a generator's output, the measures are computed once even if a filter on them follows.
    measures = F.inline_outer(
        F.array(let(split_on_whitespace(F.col("body")), word_measures))
    )
    rows = nest_columns(docs, body=text_or_empty(docs, text)).select("*", measures)
    n_words = F.col("n_words").cast("long")
    repeats = F.col("n_repeat_words").cast("long")
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    return unnest_columns(
        rows,
        n_words=n_words,
        word_chars=F.col("word_chars").cast("long"),
        n_symbols=F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long"),
        n_dup_lines=_count_duplicate_lines(F.col("body")).cast("long"),
        n_repeat_words=repeats,
        base_failed=failed,
        kept=~failed & (F.col("log_ratio") >= min_log_ratio),
        log_ratio=F.col("log_ratio"),
    )


def _hash_pair(first: Column, second: Column) -> Column:
    """One hash for an ordered pair of hashes."""
    return first.bitwiseXOR(F.shiftrightunsigned(second, MAX_BUCKET_BITS))


def _hash_pairs_at_distance(hashes: Column, distance: int) -> Column:
    """The joint hash of every element with the one ``distance`` further on."""
    count = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, count), F.slice(hashes, distance + 1, count), _hash_pair
    )


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
        )
    )


def _count_repeated_words(words: Column, pairs: Column) -> Column:
    """Words are compared only if two windows agree in the hashes of their first and last pair."""

    def window(start: Column) -> Column:
        joined = F.concat_ws(" ", *(words[start + n] for n in range(REPEAT_WINDOW)))
        return F.struct(joined.alias("words"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                *(F.get(windows, at + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda so_far, more: so_far + more)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    exact = let(
        let(F.sort_array(F.transform(starts, window)), repeated_starts), covered
    )
    return F.when(
        _count_duplicates(_hash_pairs_at_distance(pairs, REPEAT_WINDOW - 2)) > 0, exact
    ).otherwise(0)
