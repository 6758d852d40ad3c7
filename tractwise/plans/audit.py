"""Audit delivered files, records and columns to detect data loss and duplicate deliveries."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import LABEL_ROW_ID, PROFILE_HEADER, RATE_TYPES
from tractwise.operators.joins import lookup_join
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources import csv_files, workbooks
from tractwise.sources.files import read_delivery
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

_COUNTS = ("n_records", "n_loaded", "n_label")
_CSV_HEADERS = {"profile_files": PROFILE_HEADER, "rate_files": tuple(RATE_TYPES)}


def audit_deliveries(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Save an audit ledger of all delivered files and the column names found in loaded files.

    A file's status is "empty", "unreadable", "wrong_header" or "loaded". Records in a loaded file
    count as loaded, label or rejected rows. ``copy_of`` names the first byte-identical file.
    """
    record_counters = {
        "access_workbooks": _count_workbook_records,
        "profile_files": _count_profile_records,
        "rate_files": _count_rate_records,
    }
    files_by_source = {
        name: read_delivery(spark, source, name) for name in record_counters
    }

    def audit_source(name: str) -> DataFrame:
        files = files_by_source[name]
        return _ledger(files, record_counters[name](files)).select(
            F.lit(name).alias("source"), "*"
        )

    source_ledgers = run_concurrently(
        spark, *(partial(audit_source, name) for name in record_counters)
    )
    ledger = save_table(
        reduce(DataFrame.union, source_ledgers), f"{output}/file_ledger"
    )
    save_table(
        _count_files_per_column(ledger, files_by_source["access_workbooks"]),
        f"{output}/column_names",
    )
    return ledger


def _count_workbook_records(files: DataFrame) -> DataFrame:
    rows, unreadable = workbooks.decode_workbooks(files, {})
    record_counts = rows.groupBy("file_name").agg(
        *(F.count("*").alias(name) for name in _COUNTS[:2])
    )
    failed_files = unreadable.selectExpr(
        "file_name", "'unreadable' AS failure", "0L AS n_label"
    )
    return record_counts.unionByName(failed_files, allowMissingColumns=True)


def _count_profile_records(files: DataFrame) -> DataFrame:
    is_label = F.get("fields", PROFILE_HEADER.index("geo_id")) == LABEL_ROW_ID
    return _count_records_by_file(
        csv_files.split_records(files, PROFILE_HEADER), is_label
    )


def _count_rate_records(files: DataFrame) -> DataFrame:
    records = csv_files.split_records(files, list(RATE_TYPES))
    return _count_records_by_file(
        csv_files.check_types(records, RATE_TYPES), is_label=F.lit(False)
    )


def _count_records_by_file(records: DataFrame, is_label: Column) -> DataFrame:
    return records.groupBy("file_name").agg(
        F.max(F.when(F.col("record_no").isNull(), "wrong_header")).alias("failure"),
        F.count("record_no").alias("n_records"),
        F.count_if(F.col("problem").isNull() & ~is_label).alias("n_loaded"),
        F.count_if(is_label).alias("n_label"),
    )


def _ledger(files: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Build one audit row per file, comparing digests to avoid shuffling file content."""
    file_metadata = materialize(
        files.select(
            "file_name",
            F.zeroifnull(F.octet_length("content")).cast("long").alias("n_bytes"),
            F.when(F.octet_length("content") > 0, F.sha2("content", 256)).alias(
                "digest"
            ),
        )
    )
    duplicate_digests = materialize(
        file_metadata.groupBy("digest")
        .agg(F.min("file_name").alias("original"), F.count("digest").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(file_metadata, duplicate_digests, "digest", "left")
        .join(record_counts, "file_name", "left")
        .fillna(0, list(_COUNTS))
        .selectExpr(
            "file_name",
            "n_bytes",
            "if(n_bytes = 0, 'empty', coalesce(failure, 'loaded')) AS status",
            *_COUNTS,
            "n_records - n_loaded - n_label AS n_rejected",
            "nullif(original, file_name) AS copy_of",
        )
    )


def _count_files_per_column(ledger: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Count the loaded files that contain each lowercase ``column_name``, per ``source``."""
    loaded_files = ledger.filter("status = 'loaded'")
    header_dfs = [
        loaded_files.filter(F.col("source") == name).select(
            "source", F.lit(list(header)).alias("titles")
        )
        for name, header in _CSV_HEADERS.items()
    ]
    loaded_workbooks = loaded_files.filter("source = 'access_workbooks'")
    header_dfs.append(
        loaded_workbooks.join(workbooks.read_headers(workbook_files), "file_name")[
            "source", "titles"
        ]
    )
    column_names = reduce(DataFrame.union, header_dfs).selectExpr(
        "source", "explode(titles) AS column_name"
    )
    return column_names.groupBy("source", "column_name").agg(
        F.count("*").alias("n_files")
    )
