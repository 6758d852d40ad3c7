"""Check that query results remain correct after executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import assert_matches_sql
from tractwise.queries import cleaning, cleaning_sql, evaluation, evaluation_sql
from tractwise.queries.neighbours import knn_join
from tractwise.queries.neighbours_sql import KNN_JOIN


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle outputs and cached blocks from the single local executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            cleaning.label_encode, cleaning_sql.LABEL_ENCODE, id="label_encode"
        ),
        pytest.param(evaluation.roc_curve, evaluation_sql.ROC_CURVE, id="roc_curve"),
        pytest.param(knn_join, KNN_JOIN, id="knn_join"),
    ],
)
def test_query_recovers_from_executor_loss_after_each_checkpoint(
    spark, as_if_large, awkward_dir, monkeypatch, query, sql
):
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_lose_executor(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_lose_executor)
    result_df = query(spark, awkward_dir)
    for _ in range(2):
        assert_matches_sql(result_df, sql, awkward_dir)
        simulate_executor_loss(spark)
