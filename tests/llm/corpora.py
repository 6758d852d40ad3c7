"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.runtime import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ly", "ed", "sh", "ea", "nd", "of"),
    "fr": ("eau", "é", "oi", "que", "è", "ç", "ment", "aux", "ier", "ou"),
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_row id key page site line hashes dropped body content matches weight tie point node extent "
    "offset component bytes message words working_0 _left_salt _salts _slot _bucket a.b"
).split()


def generate_text(seed: int, n_words: int = 60, lang: str = "en") -> str:
    """Generate random pseudo-words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    syllable_counts = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def documents(spark, texts, **overrides) -> DataFrame:
    """Build a documents DataFrame, defaulting to ids from 0, English and a single source."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return create_literal_df(
        spark, zip(*(defaults | overrides).values()), DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append ``CONFLICTING_COLUMNS`` and ``extra_columns``, each filled with its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(df: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and ``CONFLICTING_COLUMNS`` are unchanged unless replaced."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    table = df.toArrow()
    for name in set(CONFLICTING_COLUMNS).difference(replaced_columns):
        assert set(table[name].to_pylist()) == {name}


def load_texts_by_id(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Load a sample table as a mapping from id (its first column) to text."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(next(iter(columns.values())), columns["text"]))
