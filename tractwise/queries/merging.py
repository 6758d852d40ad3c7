"""Queries that aggregate tracts, join the sources and build labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import COUNT_COLUMNS, FLAG_COLUMNS, INCOMPLETE_COUNT_COLUMNS
from tractwise.operators import joins
from tractwise.operators.features import feature_values, standardize
from tractwise.operators.ranking import top_n
from tractwise.operators.splits import class_positions, holdout
from tractwise.operators.summaries import summarize
from tractwise.plans import corrections, preparation, quality
from tractwise.plans.preparation import Sources, read_tracts
from tractwise.queries.inputs import load_examples, load_labels, load_merged
from tractwise.runtime import materialize, new_scratch_path

PREVIEW_ROWS = 5


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population, housing units and the share of tracts with each flag by state."""
    return preparation.state_rollup(read_tracts(spark, data_dir))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all count columns by state, including columns with missing values."""
    return summarize(
        read_tracts(spark, data_dir),
        ["state"],
        sums=(*COUNT_COLUMNS, *INCOMPLETE_COUNT_COLUMNS),
    )


def group_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tracts with each flag by county."""
    return summarize(
        read_tracts(spark, data_dir), ["state", "county"], means=FLAG_COLUMNS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the state rollup's join key to match the other two sources."""
    return preparation.rename_state_to_name(group_summary(spark, data_dir))


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join published tracts to their revisions on ``censustract``."""
    comparison_columns = ("state", "county", *COUNT_COLUMNS, "urban")
    published = read_tracts(spark, data_dir).select(
        "censustract", *comparison_columns, "edition"
    )
    revisions = corrections.read_revisions(spark, data_dir)
    corrected = revisions.select(
        "censustract", "revision_id", "withdrawn", *comparison_columns
    )
    return joins.inner_join(published, corrected, "censustract")


def three_way_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged modelling table with all columns retained after cleaning."""
    return load_merged(spark, data_dir)


def prepare_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup and merged tables, and return an overview of the merged table."""
    merged = preparation.prepare_merged_table(spark, data_dir, new_scratch_path(spark))
    return preparation.merged_overview(merged)


def refresh_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply tract revisions to the saved merged table and flag the affected states."""
    refreshed = corrections.refresh_merged_table(
        spark, data_dir, new_scratch_path(spark)
    )
    return refreshed.select("name", "touched", *COUNT_COLUMNS, *FLAG_COLUMNS, "obese")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table's first rows by state name, along with its full column list."""
    merged = load_merged(spark, data_dir)
    preview_columns = ("name", *COUNT_COLUMNS, "obesity", "obese")
    column_names = F.lit(",".join(merged.columns)).alias("column_names")
    top_rows = top_n(merged.select(*preview_columns), ["name"], PREVIEW_ROWS)
    return top_rows.select(
        F.col("rank").alias("row_no"), *preview_columns, column_names
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report states dropped by the join, with their source coverage, tract count and population."""
    return quality.find_unmatched_states(Sources.read(spark, data_dir))


def pruning_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns would be retained if pruning ran after the join instead of before."""
    return quality.pruning_order_report(Sources.read(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged state's feature values and label in long format."""
    features = feature_values(load_examples(spark, data_dir))
    return features.select("name", "feature", "feature_no", "value", "label")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise feature values to z-scores."""
    scaled_features = feature_values(standardize(load_examples(spark, data_dir)))
    return scaled_features.selectExpr("name", "feature", "value AS z")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign states to the train or test split, holding out exactly 20% (rounded up)."""
    return holdout(materialize(load_labels(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign states to stratified folds for five-fold and three-fold cross-validation."""
    indexed_labels = class_positions(materialize(load_labels(spark, data_dir)))
    fold_exprs = [
        f"int(class_position % {n_folds}) AS fold{n_folds}" for n_folds in (5, 3)
    ]
    return indexed_labels.selectExpr("name", "label", *fold_exprs)
