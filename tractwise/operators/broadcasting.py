"""Size check to run before broadcasting any data that grows with the input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tractwise.functions.schema import quoted

LIMIT_SETTING = "spark.tractwise.maxBroadcastBytes"
DEFAULT_LIMIT = 64 << 20

# Hash table overhead per row and per cell, excluding variable-length data.
_ROW_BYTES = 48
_CELL_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed in-memory size of ``df``."""
    terms = [f"{_ROW_BYTES + _CELL_BYTES * len(df.columns)}L"]
    for field in df.schema:
        name = quoted(field.name)
        match field.dataType:
            case StringType() | BinaryType():
                terms.append(f"coalesce(octet_length({name}), 0)")
            case AtomicType():
                pass
            case ArrayType(elementType=NumericType()):
                terms.append(f"{_CELL_BYTES}L * coalesce(array_size({name}), 0)")
            case _:
                terms.append(
                    f"{_CELL_BYTES}L * coalesce(octet_length(string({name})), 0)"
                )
    return F.expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def fits_broadcast(df: DataFrame) -> bool:
    """Check in one pass whether the estimated size of ``df`` is below ``broadcast_limit``."""
    return df.select(total_bytes(df)).first()[0] < broadcast_limit(df.sparkSession)
