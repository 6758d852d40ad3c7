"""Streaming monitors for column quality, correlations and model metrics."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.domain import PROFILE_KEYS, SUPPRESSION_MARKER
from tractwise.operators.census import (
    merge_column_stats,
    is_complete,
    narrowest_type,
    text_census,
)
from tractwise.operators.correlation import merge_moments
from tractwise.operators.metrics import binary_metrics, filter_valid_predictions
from tractwise.plans.exploration import state_labels, tract_label_moments
from tractwise.plans.preparation import drop_description_row
from tractwise.streaming.job import StreamJob


class ColumnMonitor(StreamJob):
    """Tracks which profile columns have no missing or suppressed values, and infers their types.

    The only streaming state is the saved report, with one row of counts per column.
    """

    def start(self, profile: DataFrame) -> StreamingQuery:
        return self._start(
            drop_description_row(profile).drop(*PROFILE_KEYS), self._update
        )

    def result(self) -> DataFrame:
        report = self._table("columns").read()
        return report.select(
            "column_name", "n_missing", "n_marked", "kept", "data_type"
        )

    def _update(self, batch_df: DataFrame, version: int) -> None:
        report_table = self._table("columns")
        column_stats = text_census(batch_df, [SUPPRESSION_MARKER])
        if report_table.exists(before=version):
            column_stats = merge_column_stats(
                report_table.read(before=version), column_stats
            )
        derived_columns = {
            "kept": is_complete(),
            "data_type": F.when(is_complete(), narrowest_type()),
        }
        report_table.replace(column_stats.withColumns(derived_columns), version)


class CorrelationMonitor(StreamJob):
    """Tracks each tract measure's correlation with the state-level label derived from ``rates``.

    The only streaming state is the saved report, with one row of moments per measure.
    """

    def __init__(self, rates: DataFrame, output: str, **options):
        super().__init__(rates.sparkSession, output, **options)
        self._labels = state_labels(rates)

    def start(self, tracts: DataFrame) -> StreamingQuery:
        return self._start(tracts, self._update)

    def result(self) -> DataFrame:
        return self._table("correlations").read().select("feature", "n", "r")

    def _update(self, tracts: DataFrame, version: int) -> None:
        report_table = self._table("correlations")
        moments = tract_label_moments(tracts, self._labels)
        if report_table.exists(before=version):
            moments = merge_moments(report_table.read(before=version), moments)
        report_table.replace(moments, version)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows in each Arrow batch so that streaming deduplication shuffles less data."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class DailyMetrics(StreamJob):
    """Tracks each model's metrics by score date. Each batch upserts only the affected dates.

    Each record counts once towards its score date, even if it arrives late or is redelivered,
    so there is no watermark and score IDs stay in Spark's state store indefinitely.
    """

    _DAY = ["model", "score_date"]

    def start(self, scores: DataFrame) -> StreamingQuery:
        valid_scores = filter_valid_predictions(scores).selectExpr(
            "score_id",
            "model",
            "CAST(scored_at AS date) AS score_date",
            "label",
            "prediction",
        )
        daily_metrics = binary_metrics(
            _deduplicate_within_batches(valid_scores).dropDuplicates(["score_id"]),
            self._DAY,
        )
        return self._start(
            daily_metrics, self._table("metrics", self._DAY).upsert, mode="update"
        )

    def result(self) -> DataFrame:
        return self._table("metrics", self._DAY).read()
