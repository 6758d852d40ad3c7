"""Deduplicate revisions that may arrive late, more than once or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.schema import require_columns


def latest_per_key(revisions: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Spark prunes older rows before the shuffle."""
    require_columns(revisions, [key, *order])
    newest_first = Window.partitionBy(key).orderBy(*map(F.desc, order))
    ranked = revisions.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter("_age = 1").drop("_age")


def filter_newer_revisions(
    revisions: DataFrame, applied: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return each key's latest revision, unless an equal or newer one is already ``applied``."""
    combined = revisions.selectExpr("*", "false AS _applied")
    combined = combined.unionByName(applied.selectExpr("*", "true AS _applied"))
    return (
        latest_per_key(combined, key, [*order, "_applied"])
        .filter("NOT _applied")
        .drop("_applied")
    )
