"""Reproducible train/test splits, cross-validation folds and samples.

Rows are ordered by a seeded hash of their key, so results do not depend on the order or
partitioning of the input, and sizes are exact rather than approximate.
"""

import math
import threading
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.schema import quoted, require_columns
from tractwise.operators.ranking import Order, number_rows
from tractwise.runtime import materialize, get_shuffle_partitions

SEED = 42
TEST_FRACTION = 0.2

_DIGEST_DIGITS = 32

# Hex digits of the digest resolved per pass, giving 4,096 buckets of equal expected size.
_BUCKET_DIGITS = 3

# Format of the suffix added by ``make_key_unique``. It sorts before any other possible suffix.
_SERIAL_DIGITS = 19
_SERIAL_PATTERN = rf"\x00\d{{{_SERIAL_DIGITS}}}\z"


def make_key_unique(df: DataFrame, order: Order, key: str = "name") -> DataFrame:
    """Make a string ``key`` unique by appending a per-key row number, assigned in ``order``.

    Splits and folds still hash the original key and use the row number only as a tiebreaker.
    Sorting by the key likewise preserves the order of the original keys.
    """
    suffix = F.lpad(F.col("_serial").cast("string"), _SERIAL_DIGITS, "0")
    numbered = number_rows(df, order, "_serial", by=[key])
    return numbered.withColumn(key, F.concat(quoted(key), F.lit("\0"), suffix)).drop(
        "_serial"
    )


def _shuffle_key(key: str, salt: str) -> Column:
    """Build a sort key that orders rows by the MD5 digest of their salted key, then by the key."""
    key_str = F.col(quoted(key)).cast("string")
    base_key = F.when(
        key_str.contains("\0"), F.regexp_replace(key_str, _SERIAL_PATTERN, "")
    ).otherwise(key_str)
    return F.concat(F.md5(F.concat(F.lit(salt), base_key)), key_str)


def _is_in_first_fraction(df: DataFrame, order: Column, fraction: Fraction) -> Column:
    """Return a predicate that selects the first ``fraction`` of the rows, rounded up.

    Each pass counts rows by the next digits of ``order`` and narrows the search to the bucket
    containing the cutoff row, so a trillion rows take four passes over the key and no sort.
    """
    prefix, remaining = "", None
    keys = df.select(order.alias("key"))
    while True:
        buckets = sorted(
            keys.filter(F.col("key").startswith(prefix) if prefix else F.lit(True))
            .groupBy(F.substring("key", 1, len(prefix) + _BUCKET_DIGITS))
            .agg(F.count("*"), F.expr("min(xxhash64(key)) = max(xxhash64(key))"))
            .collect()
        )
        if remaining is None:
            remaining = math.ceil(fraction * sum(size for _, size, _ in buckets))
        if remaining == 0:
            return F.lit(False)
        for prefix, size, all_equal in buckets:
            if size == remaining or (size > remaining and all_equal):
                return F.substring(order, 1, len(prefix)) <= prefix
            if size > remaining:
                break
            remaining -= size


def holdout(
    df: DataFrame,
    key: str = "name",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: "test" for exactly ``test_fraction`` of the rows, rounded up, else "train".

    The result is a plain projection of ``df``. Rows that share a key go to the same split, and
    rows with a null key go to the training set.
    """
    require_columns(df, [key])
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not at {test_fraction}"
        )
    non_null_df = df.dropna(subset=quoted(key))
    is_test = _is_in_first_fraction(
        non_null_df, _shuffle_key(key, f"{seed}:"), Fraction(str(test_fraction))
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``split`` column."""
    train, test = (
        split.filter(F.col("split") == split_name) for split_name in ("train", "test")
    )
    return train.drop("split"), test.drop("split")


def train_test(df: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets using ``holdout``."""
    return sides(holdout(df, **options))


def class_positions(
    df: DataFrame, key: str = "name", label: str = "label", seed: int = SEED
) -> DataFrame:
    """Add ``class_position``, a zero-based row number within each class, in seeded hash order."""
    require_columns(df, [key, label])
    digest = F.substring(_shuffle_key(key, f"fold:{seed}:"), 1, _DIGEST_DIGITS)
    # The sort key is shuffled with every row, so store the digest as binary to halve its size.
    hashed = df.withColumn("_digest", F.unhex(digest))
    order = ["_digest", F.col(quoted(key)).cast("string")]
    # Use enough leading digits for at least four buckets per shuffle partition.
    n_digits = math.ceil(math.log(4 * get_shuffle_partitions(df.sparkSession), 16))
    bucket = F.substring(F.hex("_digest"), 1, n_digits)
    return number_rows(hashed, order, "class_position", [label], bucket).drop("_digest")


def stratified_folds(df: DataFrame, n_folds: int, **options) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    return _assign_folds(class_positions(df, **options), n_folds)


def _assign_folds(ranked: DataFrame, n_folds: int) -> DataFrame:
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    fold = (F.col("class_position") % n_folds).cast("int")
    return ranked.withColumn("fold", fold).drop("class_position")


class SplitExamples:
    """Examples whose train/test split and fold ranking are computed once and shared by studies."""

    def __init__(self, examples: DataFrame):
        self.all = examples
        self._split = self._positioned = None
        self._splitting = threading.Lock()
        self._positioning = threading.Lock()

    def train_test(self) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets, computing the ``holdout`` on first use."""
        with self._splitting:
            if self._split is None:
                self._split = holdout(self.all)
        return sides(self._split)

    def in_folds(self, n_folds: int) -> DataFrame:
        """Assign stratified folds, reusing one checkpointed ranking for any number of folds."""
        with self._positioning:
            if self._positioned is None:
                self._positioned = materialize(class_positions(self.all))
        return _assign_folds(self._positioned, n_folds)


def sample_by_hash_threshold(
    examples: DataFrame, size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a seeded sample of ``size`` examples. Uses a filter, so it scales to large samples."""
    order = _shuffle_key("name", f"sample:{seed}:")
    return examples.filter(
        _is_in_first_fraction(examples, order, Fraction(size, total_rows))
    )


def uniform_hash(seed: int = SEED) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and ``name``."""
    return F.expr(f"shiftrightunsigned(xxhash64({seed}L, name), 11) / {1 << 53}")


def draw_sample(
    examples: DataFrame, size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Return the first ``size`` examples, ordered by a seeded hash of ``name``.

    The input is prefiltered to about twice that many rows to keep task results small.
    """
    hash_value = uniform_hash(seed)
    candidates = examples.filter(hash_value <= (2 * size + 100) / max(1, total_rows))
    return candidates.orderBy(hash_value, "name").limit(size)
