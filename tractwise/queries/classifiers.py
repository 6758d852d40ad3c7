"""Queries for SVMs, tree ensembles and comparisons across classifiers."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.models.base import Classifier
from tractwise.models.svm import Svm, kernel_widths
from tractwise.models.trees import BoostedTrees
from tractwise.operators.features import standardize
from tractwise.operators.splits import train_test
from tractwise.plans import comparison, forest_studies, svm_studies
from tractwise.plans.exploration import select_top_ranked
from tractwise.plans.forest_studies import FOREST
from tractwise.plans.preparation import read_tracts
from tractwise.queries.inputs import load_examples, load_labels
from tractwise.runtime import new_scratch_path

_SEARCH_COLUMNS = (
    "n",
    *(f"fold_{fold}" for fold in range(svm_studies.FOLDS)),
    "mean_score",
    "rank",
)


def _holdout_scores(classifier: Classifier, examples: DataFrame) -> DataFrame:
    train, test = train_test(examples)
    return classifier.fit(train).score(test)


def rbf_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RBF kernel's gamma on the training set under the "scale" and "auto" rules."""
    train, _ = train_test(load_examples(spark, data_dir))
    return kernel_widths(train)


def svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline SVM's margins and predictions on the test set."""
    return _holdout_scores(Svm(), load_examples(spark, data_dir)).drop("probability")


def svm_scaled_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline SVM on standardised features so that totals do not dominate proportions."""
    return _holdout_scores(Svm(), standardize(load_examples(spark, data_dir))).drop(
        "probability"
    )


def svm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline SVM's margins and calibrated probabilities on the test set."""
    return _holdout_scores(svm_studies.BASELINE, load_examples(spark, data_dir))


def svm_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six (C, gamma) combinations by mean F1 over three folds."""
    search_result = svm_studies.random_search(load_examples(spark, data_dir))
    return search_result.ranking("f1").select("c", "gamma", *_SEARCH_COLUMNS)


def svm_kernel_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twelve (kernel, C) combinations by mean F1 over three folds."""
    ranking = svm_studies.kernel_search(load_examples(spark, data_dir))
    return ranking.select("kernel", "c", "gamma", *_SEARCH_COLUMNS, "auc")


def svm_tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for the baseline SVM and the best SVM by F1."""
    return svm_studies.svm_tuning_study(spark, data_dir, new_scratch_path(spark))


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set probabilities and predictions from a 100-tree random forest."""
    return _holdout_scores(FOREST, load_examples(spark, data_dir))


def forest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test state's probability of high obesity, averaged over the forest's trees."""
    return forest_classify(spark, data_dir).drop("prediction")


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by impurity-based importance in the random forest."""
    train, _ = train_test(load_examples(spark, data_dir))
    return FOREST.fit(train).importances(spark)


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's ten most important features."""
    return select_top_ranked(forest_importances(spark, data_dir)).select(
        "rank", "feature", "importance"
    )


def forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top ten features, with its holdout metrics on each row."""
    return forest_studies.forest_study(spark, data_dir, new_scratch_path(spark))


def boosted_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set probabilities and predictions from gradient-boosted trees."""
    return _holdout_scores(BoostedTrees(), load_examples(spark, data_dir))


def score_unrated_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score states that have no obesity rate using a saved and reloaded random forest."""
    return forest_studies.score_unrated_states(spark, data_dir, new_scratch_path(spark))


def tract_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test states with a random forest trained on tract-level data."""
    tracts = read_tracts(spark, data_dir)
    state_labels = load_labels(spark, data_dir)
    return forest_studies.classify_by_tracts(tracts, state_labels)


def cv_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three baseline classifiers on the same five folds."""
    return comparison.compare_on_folds(load_examples(spark, data_dir))


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end and return its report on five classifiers."""
    return comparison.full_study(spark, data_dir, new_scratch_path(spark))
