"""Random forest training, evaluation and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.domain import MEASURE_COLUMNS
from tractwise.models.base import with_prediction
from tractwise.models.trees import RandomForest, TreeModel
from tractwise.operators.features import assemble
from tractwise.operators.joins import lookup_join
from tractwise.operators.metrics import REPORTED_METRICS, evaluate
from tractwise.operators.splits import SplitExamples, holdout, sides
from tractwise.plans.exploration import select_top_ranked
from tractwise.plans.preparation import (
    Sources,
    clean_profile,
    merged_table,
    rate_free_examples,
    state_rollup,
    study_examples,
    unrated,
)
from tractwise.runtime import run_concurrently, materialize, new_scratch_path
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table

FOREST = RandomForest()

# State-level labels are a weak signal for individual tracts, so deeper trees add very little.
TRACT_FOREST = RandomForest(max_depth=8)


def evaluate_forest(
    examples: SplitExamples, output: str
) -> tuple[DataFrame, DataFrame]:
    """Fit a forest; return holdout metrics and the top ten features, saved as ``top_importances``."""
    train, test = examples.train_test()
    model = FOREST.fit(train)
    top_features = select_top_ranked(model.importances(train.sparkSession))
    top_features = top_features.select("rank", "feature", "importance", "in_top_five")
    # Checkpoint the scores so Spark does not serialize the trees with every evaluation stage.
    scores = materialize(model.score(test))
    return evaluate(scores), save_table(top_features, f"{output}/top_importances")


def forest_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Train the forest, and report its ten most important features with its holdout metrics."""
    examples = study_examples(merged_table(Sources.read(spark, source)))
    metrics, top_features = evaluate_forest(SplitExamples(examples), output)
    metrics = save_table(
        metrics.selectExpr("n AS n_test", *REPORTED_METRICS), f"{output}/forest_report"
    )
    metrics_row = metrics.first()
    return top_features.withColumns(
        {name: F.lit(metrics_row[name]).cast(dtype) for name, dtype in metrics.dtypes}
    )


def score_unrated_states(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Save a forest trained on all rated states, reload it and score the states without a rate."""
    sources = Sources.read(spark, source)
    rollup, profile = run_concurrently(
        spark,
        lambda: materialize(state_rollup(sources.tracts)),
        lambda: clean_profile(sources.profile),
    )
    FOREST.fit(rate_free_examples(rollup, profile, sources.rates)).save(
        spark, f"{output}/forest"
    )

    model = TreeModel.load(spark, f"{output}/forest")
    states = unrated(rollup, sources.rates).join(profile, "name")
    scored = model.score(assemble(states, "name", model.features, carry=["pop2010"]))
    return save_table(scored, f"{output}/unrated_scores")


def classify_by_tracts(tracts: DataFrame, states: DataFrame) -> DataFrame:
    """Train on tracts that inherit their state's ``label``, and average the scores per test state.

    The split is computed on ``states`` (``name``, ``label``), so no state appears in both the
    training and test sets.
    """
    state_splits = holdout(materialize(states)).withColumnRenamed("name", "state")
    # Tree split points are sampled by name, so duplicate tracts also need unique row ids.
    tracts_with_id = tracts.select(
        "state", *MEASURE_COLUMNS, F.monotonically_increasing_id().alias("row_name")
    )
    # Stage as Parquet, which bit-packs flags and allows column pruning on each pass.
    staged = save_table(
        lookup_join(tracts_with_id, state_splits, "state"),
        new_scratch_path(tracts.sparkSession),
    )
    examples = assemble(
        staged, "row_name", MEASURE_COLUMNS, carry=["state", "label", "split"]
    )
    train, test = sides(examples)
    state_scores = (
        TRACT_FOREST.fit(train)
        .score(test)
        .groupBy(F.col("state").alias("name"), "label")
        .agg(F.count("*").alias("n_rows"), F.avg("probability").alias("probability"))
    )
    return with_prediction(state_scores)
