"""Resolve and read a source table by name in any supported format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.schema import require_columns
from tractwise.sources import filesystem
from tractwise.sources.csv_files import read_csv
from tractwise.sources.files import sniff_format
from tractwise.sources.locations import Source, locate, get_explicit_path
from tractwise.sources.workbooks import read_workbooks

_FORMATS = ("parquet", "csv", "xlsx")


def read_source(
    spark: SparkSession,
    source: Source,
    name: str,
    required: Sequence[str] = (),
    typed: bool = True,
) -> DataFrame:
    """Read a table from its explicit path, or else ``<name>.parquet``, ``.csv`` or ``.xlsx``.

    The path may be a file or a folder. Column names are lowercased. If ``typed`` is false, CSV and
    workbook columns are read as strings. Fails if a ``required`` column is missing.
    """
    types = None if typed else {}
    match _resolve_source(spark, source, name):
        case "parquet", path:
            df = spark.read.parquet(filesystem.escape_glob(path))
        case "csv", path:
            df = read_csv(spark, filesystem.escape_glob(path), types)
        case _, path:
            df = read_workbooks(spark, path, types)
    df = df.toDF(*map(str.lower, df.columns))
    require_columns(df, required, name)
    return df


def _resolve_source(spark: SparkSession, source: Source, name: str) -> tuple[str, str]:
    """Return the table's format and path."""
    if path := get_explicit_path(source, name):
        return sniff_format(spark, path), path
    for file_format in _FORMATS:
        if filesystem.exists(spark, path := locate(source, name, f".{file_format}")):
            return file_format, path
    raise FileNotFoundError(
        f"There is no {locate(source, name, '')} as {', '.join(_FORMATS)}"
    )
