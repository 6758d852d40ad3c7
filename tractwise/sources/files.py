"""Read delivered files into a DataFrame of ``file_name``, ``received_at`` and ``content``.

Spark's readers skip empty and hidden files. A delivery needs one row for every file, so skipped
files are identified from the directory listing and loaded separately.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tractwise.runtime import create_literal_df, new_scratch_path, ship_package
from tractwise.sources import filesystem
from tractwise.sources.locations import Source, locate, get_explicit_path
from tractwise.sources.tables import read_table

# Files above this size are split into chunks that are decoded in parallel.
CHUNK_BYTES = 1 << 20

MAX_BATCH_BYTES_KEY = "spark.tractwise.maxBatchBytes"
DEFAULT_BATCH_BYTES = 16 << 30

# Target number of micro-batches for a backlog, even if it would fit in a single batch.
BACKLOG_BATCHES = 3

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")

# Magic bytes of each format. Anything else is treated as CSV.
_SIGNATURES = {b"PAR1": "parquet", b"PK\x03\x04": "xlsx"}
_MAX_FILES_TO_SNIFF = 16


def build_stream_reader(
    spark: SparkSession, backlog_bytes: int = 0
) -> DataStreamReader:
    """Build a stream reader that ingests new files of any age in size-limited micro-batches."""
    max_bytes = int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES)))
    batch_bytes = min(
        max_bytes, math.ceil(backlog_bytes / BACKLOG_BATCHES) or max_bytes
    )
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def is_overlooked(file: filesystem.FileInfo) -> bool:
    """Return whether Spark's readers skip this file because it is empty or hidden."""
    return not file.size or bool(_HIDDEN_PATH_PATTERN.search(file.name))


def sniff_format(spark: SparkSession, path: str) -> str:
    """Detect "parquet", "xlsx" or "csv" from the magic bytes of the files at ``path``."""
    files = sorted(filesystem.list_files(spark, path), key=is_overlooked)[
        :_MAX_FILES_TO_SNIFF
    ]
    formats = (
        _SIGNATURES.get(filesystem.read_first_bytes(spark, file.path, 4))
        for file in files
    )
    return next(filter(None, formats), "csv")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, or a folder recursively with file names relative to ``path``."""
    files = filesystem.list_files(spark, path)
    skipped = list(filter(is_overlooked, files))
    if len(skipped) == len(files):
        return read_skipped_files(spark, skipped)
    prefix = files[0].path.removesuffix(files[0].name)
    files_df = _read_binary_files(spark.read, path, prefix)
    return files_df.union(read_skipped_files(spark, skipped)) if skipped else files_df


def stream_folder(
    spark: SparkSession, folder: str, backlog_bytes: int = 0
) -> DataFrame:
    """Stream each new file under ``folder`` once, excluding empty and hidden files."""
    prefix = filesystem.qualify_path(spark, folder) + "/"
    return _read_binary_files(build_stream_reader(spark, backlog_bytes), folder, prefix)


def read_skipped_files(
    spark: SparkSession, files: Sequence[filesystem.FileInfo]
) -> DataFrame:
    """Return one row per file, reading the contents from scratch copies with non-hidden names."""
    metadata = [
        (index, file.name, file.modified_ms) for index, file in enumerate(files)
    ]
    df = create_literal_df(spark, metadata, "number int, name string, ms long")
    content = F.lit(b"")
    if any(file.size for file in files):
        scratch_path = new_scratch_path(spark)
        for file_index, file in enumerate(files):
            filesystem.copy_file(spark, file.path, f"{scratch_path}/{file_index}")
        raw_df = spark.read.format("binaryFile").load(scratch_path)
        content_df = raw_df.selectExpr(
            "int(substring_index(path, '/', -1)) AS number", "content"
        )
        df = df.join(content_df, "number", "left")
        content = F.coalesce("content", content)
    return _select_file_columns(df, F.col("name"), F.timestamp_millis("ms"), content)


def is_packed(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the delivery ``name`` is a Parquet table of files rather than raw files."""
    if path := get_explicit_path(source, name):
        return sniff_format(spark, path) == "parquet"
    return filesystem.exists(spark, locate(source, name))


def read_delivery(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the files packed in ``<name>.parquet``, falling back to the folder ``<name>/``."""
    if is_packed(spark, source, name):
        return read_table(spark, source, name, ("file_name", "content"))
    return read_folder(spark, locate(source, name, suffix=""))


def split_into_chunks(
    files_df: DataFrame,
    split_fn: Callable[[memoryview], Iterable[bytes]],
    piece_bytes: int,
) -> DataFrame:
    """Return ``file_name``, ``piece`` and ``content``, splitting large files with ``split_fn``.

    Chunks are emitted one at a time and shuffled so that a large file does not cause task skew.
    There is at least one partition per core, since file size is a poor proxy for decoding cost.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_large = pc.greater(pc.binary_length(batch["content"]), piece_bytes)
            yield batch.filter(pc.invert(is_large))
            for i in pc.indices_nonzero(is_large).to_pylist():
                name = batch["file_name"][i].as_py()
                content = batch["content"][i].as_buffer()
                for chunk_index, chunk in enumerate(split_fn(memoryview(content))):
                    yield pa.record_batch(
                        [[name], [chunk_index], [chunk]], batch.schema
                    )

    spark = files_df.sparkSession
    ship_package(spark)
    content = "coalesce(binary(content), X'') AS content"
    df = files_df.selectExpr("file_name", "0L AS piece", content)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return df.mapInArrow(split_batches, df.schema).repartition(
        num_partitions, "file_name", "piece"
    )


def _read_binary_files(reader, path: str, prefix: str) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    df = reader.option("recursiveFileLookup", True).load(filesystem.escape_glob(path))
    name = F.substr("path", F.lit(len(prefix) + 1))
    return _select_file_columns(df, name, F.col("modificationTime"), F.col("content"))


def _select_file_columns(
    df: DataFrame, name: Column, modified_at: Column, content: Column
) -> DataFrame:
    selected_df = df.select(name, modified_at.cast("timestamp_ntz"), content)
    return selected_df.toDF("file_name", "received_at", "content")
