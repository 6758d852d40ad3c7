"""Text corpus pipeline: language filtering, boilerplate removal, deduplication, decontamination, BPE.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

``SOURCE`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage is written to Parquet
and read back, so losing an executor only reruns tasks from the current stage. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output, and
long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import boilerplate, bpe, decontamination, language, near_duplicates
from tractwise.llm.columns import nest_columns, unnest_columns
from tractwise.llm.queries import read_benchmark, read_documents
from tractwise.runtime import new_scratch_path
from tractwise.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are more likely than not in one of the languages labelled in ``lang``.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are still
    classified, but if every ``lang`` is null there are no training labels and all rows are dropped.
    Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit_language_id_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across documents from the same ``source`` and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Documents with no lines removed are kept, even
    if they are null, empty or duplicated. Null sources are treated as a single source.
    """
    cleaned_df = boilerplate.drop_boilerplate(
        nest_columns(docs, source=F.col("source"), text=F.col("text"))
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return unnest_columns(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps a single row, the one with the lowest ``doc_id``. Documents with a null id or
    no words are excluded from the comparison and always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with benchmark text. Null and empty texts never match."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``token_ids``, ``n_tokens`` and ``decoded_sha256``.

    The digest is computed from the decoded text, so it can verify that encoding was lossless. Null
    text is treated as empty and yields no tokens. Duplicate rows are preserved. Input columns with
    one of these output names are overwritten, and an input column named ``decoded`` is dropped.
    """
    metadata_columns = [name for name in docs.columns if name != "text"]
    return (
        bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True, keep=metadata_columns)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written to a subdirectory of ``output_dir`` named after it. ``output_dir`` defaults
    to a new scratch path in the shared directory. Existing output is never overwritten.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}", compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the stages' tables")
    given = parser.parse_args()
    run(build_session(), given.source, given.output).show(truncate=40)
