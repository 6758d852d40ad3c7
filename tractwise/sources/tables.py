"""Read and write whole tables as Parquet or CSV."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.functions.schema import require_columns
from tractwise.sources.filesystem import escape_glob
from tractwise.sources.locations import Source, locate

# Standard CSV quoting, without Spark's whitespace trimming or line separator detection.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(
    spark: SparkSession, source: Source, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read the Parquet table ``name``, failing fast if a ``required`` column is missing."""
    df = spark.read.parquet(escape_glob(locate(source, name)))
    require_columns(df, required, name)
    return df


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    This truncates the lineage of ``df``: the returned DataFrame reads from the written files.
    """
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files, each with a header row, and read them back."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, mode="overwrite")
    return read_saved_csv(df.sparkSession, path, df.schema)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``save_csv`` output. Only unquoted empty fields are null; "" and NA are strings."""
    # Spark always uses a null marker, so pass a random sentinel that no value will match.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS, **options).csv(path)
    )
