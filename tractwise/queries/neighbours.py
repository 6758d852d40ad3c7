"""Queries for k-nearest neighbours (k-NN): joins, classification, tuning and studies."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.models.knn import WEIGHTS, Knn, score_all
from tractwise.models.tuning import parameter_grid, with_parameters
from tractwise.operators import neighbours
from tractwise.operators.features import standardize
from tractwise.operators.metrics import cross_validation_scores
from tractwise.operators.splits import train_test
from tractwise.plans import knn_studies, resumable
from tractwise.plans.knn_studies import BASELINE, FOLDS, LARGEST_K, search_grid
from tractwise.queries.inputs import load_examples, load_merged
from tractwise.runtime import new_scratch_path

# Recall targets for approximate nearest-neighbour search. Classification needs higher recall
# because, with k=5, a single incorrect neighbour can flip the prediction.
JOIN_RECALL = 0.95
VOTE_RECALL = 0.99


def _classify(knn: Knn, examples: DataFrame) -> DataFrame:
    train, test = train_test(examples)
    return (
        knn.fit(train).score(test).select("name", "label", "probability", "prediction")
    )


def _grid_ranking(examples: DataFrame, metric: str) -> DataFrame:
    fold_columns = [f"fold_{fold}" for fold in range(FOLDS)]
    ranking = search_grid(examples).ranking(metric)
    return ranking.select("k", "weights", *fold_columns, "mean_score", "rank")


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest training states for each test state."""
    train, test = train_test(load_examples(spark, data_dir))
    nearest_neighbours = neighbours.knn_join(test.drop("label"), train, BASELINE.k)
    return nearest_neighbours.select("name", "rank", "neighbour", "distance")


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate k-NN join (k=20) of test to training states on standardised features."""
    train, test = train_test(standardize(load_examples(spark, data_dir)))
    nearest_neighbours = neighbours.knn_join(
        test.drop("label"), train, LARGEST_K, recall=JOIN_RECALL
    )
    return nearest_neighbours.select("name", "rank", "neighbour", "distance")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test states using five neighbours with uniform weights."""
    return _classify(BASELINE, load_examples(spark, data_dir))


def knn_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test states using inverse-distance weights."""
    return _classify(Knn(BASELINE.k, "distance"), load_examples(spark, data_dir))


def knn_scaled_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test states on standardised features so totals do not dominate the distance."""
    return _classify(BASELINE, standardize(load_examples(spark, data_dir)))


def knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test states using five approximate neighbours with uniform weights."""
    return _classify(
        Knn(BASELINE.k, recall=VOTE_RECALL), load_examples(spark, data_dir)
    )


def knn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test state's probability of high obesity with uniform and distance weights."""
    train, test = train_test(load_examples(spark, data_dir))
    candidates = parameter_grid(BASELINE, weights=WEIGHTS)
    predictions = score_all(
        candidates, neighbours.NeighbourIndex(train, BASELINE.k), test
    )
    return with_parameters(predictions, candidates).select(
        "name", "weights", "label", "probability"
    )


def knn_grid_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 40 grid search candidates by mean F1 over five folds."""
    return _grid_ranking(load_examples(spark, data_dir), "f1")


def knn_grid_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 40 grid search candidates by mean accuracy over five folds."""
    return _grid_ranking(load_examples(spark, data_dir), "accuracy")


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidates by F1 and by accuracy, each with its score on the other metric."""
    grid_search = search_grid(load_examples(spark, data_dir))
    return grid_search.winner("f1", other="accuracy").union(
        grid_search.winner("accuracy", other="f1")
    )


def cv_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's out-of-fold prediction from the most accurate candidate."""
    grid_search = search_grid(load_examples(spark, data_dir))
    best_knn = grid_search.best("accuracy")
    predictions = knn_studies.with_settings(grid_search.out_of_fold(best_knn), best_knn)
    return predictions.select(
        "name", "fold", "label", "k", "weights", "probability", "prediction"
    )


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold and overall metrics for the predictions from ``cv_predict``."""
    return cross_validation_scores(cv_predict(spark, data_dir))


def refit_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test states with a classifier tuned on the training split only."""
    return knn_studies.refit_tuned(spark, data_dir, new_scratch_path(spark))


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage from the obesity rate and scaling affect baseline metrics."""
    return knn_studies.leakage_comparison(load_merged(spark, data_dir))


def knn_tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for the baseline and the best candidate by F1."""
    return knn_studies.knn_tuning_study(spark, data_dir, new_scratch_path(spark))


def knn_retest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation and holdout metrics using the saved merged table."""
    return knn_studies.knn_retest_study(spark, data_dir, new_scratch_path(spark))


def standalone_knn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation and holdout metrics, pruning the rate columns after the join."""
    return knn_studies.standalone_knn_study(spark, data_dir, new_scratch_path(spark))


def resume_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged study up to the merged table, resume it, and report on every stage."""
    output_dir = new_scratch_path(spark)
    resumable.StagedStudy(spark, data_dir, output_dir).run(stop_after="merged")
    return resumable.resume_study(spark, data_dir, output_dir)
