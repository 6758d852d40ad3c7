"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import (
    boilerplate,
    bpe,
    credentials,
    decontamination,
    language,
    masked_lm,
    near_duplicates,
    quality,
    sharding,
)
from tractwise.runtime import materialize
from tractwise.sources.tables import read_table

SHARDS = 24
LANGUAGE_FOLDS = 5

# Storage overhead per record, in addition to its text.
RECORD_BYTES = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that training data must not contain."""
    return read_table(spark, data_dir, "benchmark", ["item_id", "text"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal byte size, split by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    sized_df = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    dimensions = ["lang", "source", "n_chars"]
    return sharding.assign_shards(
        materialize(sized_df), dimensions, shards=SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-bigram similarity and flag which ones to keep."""
    similarity = near_duplicates.Similarity(words=2, threshold=0.8)
    return near_duplicates.near_duplicate_groups(
        read_documents(spark, data_dir), similarity
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(
        docs, bpe.Vocabulary.load(), round_trip=True, keep=["doc_id"]
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the corpus for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_language_id_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and count dropped lines per document."""
    cleaned_df = boilerplate.drop_boilerplate(
        read_documents(spark, data_dir), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with ``item:start:end:edits`` per matched item."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    fields = ("item_id", "start", "end", "edits")
    formatted = F.transform(
        "matches", lambda match: F.concat_ws(":", *(match[f] for f in fields))
    )
    return decontamination.find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(formatted, ",").alias("matches"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans and verdicts of the secrets detected in each document.

    Each document is treated as a repository owned by its source. Base detectors report the full
    match, so the span of an assignment starts at the keyword.
    """
    findings = F.col("findings")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter(findings, lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_documents(spark, data_dir)
    detectors = [
        replace(detector, whole_match=detector.base)
        for detector in credentials.DETECTORS
    ]
    scanned_df = credentials.scan_secrets(
        docs, "doc_id", owner="source", detectors=detectors
    )
    return scanned_df.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(findings, lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
        F.array_join(findings["verdict"], ",").alias("verdicts"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_documents(spark, data_dir)
    return masked_lm.score_documents(
        docs, masked_lm.fit_masked_model(docs), keep=["doc_id"]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using documents labelled good and non-toxic as the trusted set."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    ratios = quality.fit_ngram_ratios(
        docs, trusted=labels.filter("quality = 1 AND toxic = 0")
    )
    return quality.score_quality(docs, ratios).drop("text")
