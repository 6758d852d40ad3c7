"""Hyperparameter search and model selection by cross-validation."""

import itertools
import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.schema import literal_array
from tractwise.models.base import Classifier
from tractwise.operators.metrics import METRICS, TIE_DECIMALS, binary_metrics
from tractwise.operators.ranking import rank_report
from tractwise.operators.splits import SEED, SplitExamples
from tractwise.runtime import materialize


def parameter_grid(base: Classifier, **param_values: Iterable) -> list[Classifier]:
    """Return a copy of ``base`` per parameter combination. The first parameter varies slowest."""
    combinations = itertools.product(*param_values.values())
    return [replace(base, **dict(zip(param_values, values))) for values in combinations]


def sample_candidates(
    grid: Sequence[Classifier], count: int, seed: int = SEED
) -> list[Classifier]:
    """Sample up to ``count`` candidates without replacement, preserving grid order."""
    indices = random.Random(seed).sample(range(len(grid)), min(count, len(grid)))
    return [grid[idx] for idx in sorted(indices)]


def with_parameters(df: DataFrame, candidates: Sequence[Classifier]) -> DataFrame:
    """Add one column per parameter of the row's ``candidate``."""
    candidate_params = [candidate.parameters() for candidate in candidates]
    columns = [
        f"{literal_array(params[name] for params in candidate_params)}[candidate] AS {name}"
        for name in candidate_params[0]
    ]
    return df.selectExpr("*", *columns)


@dataclass(frozen=True)
class SearchResult:
    """Cross-validation results, which can be ranked by any metric without refitting."""

    candidates: Sequence[Classifier]
    folds: int
    scores: DataFrame
    fold_metrics: DataFrame

    def ranking(self, metric: str) -> DataFrame:
        """Return each candidate's parameters, ``n``, ``fold_0``, ..., ``mean_score`` and ``rank``.

        Ties go to the earlier candidate.
        """
        if metric not in METRICS:
            raise ValueError(
                f"The metric must be one of {', '.join(METRICS)}, not {metric}"
            )
        fold_exprs = [
            f"max(if(fold = {fold}, {metric}, NULL)) AS fold_{fold}"
            for fold in range(self.folds)
        ]
        means_df = self.fold_metrics.groupBy("candidate").agg(
            *map(F.expr, ["sum(n) AS n", *fold_exprs, f"avg({metric}) AS mean_score"])
        )
        ranked_df = rank_report(
            means_df, [F.round("mean_score", TIE_DECIMALS).desc(), "candidate"]
        )
        return with_parameters(ranked_df, self.candidates)

    def winner(self, metric: str, other: str) -> DataFrame:
        """Return the best candidate as one row, with its tie count and mean ``other`` metric."""
        tie_count = F.count("*").over(
            Window.partitionBy(F.round("mean_score", TIE_DECIMALS))
        )
        best_df = (
            self.ranking(metric)
            .withColumn("n_tied", tie_count.cast("int"))
            .filter("rank = 1")
        )
        other_scores_df = self.ranking(other).selectExpr(
            "candidate", "mean_score AS other_score"
        )
        output_cols = (
            *self.candidates[0].parameters(),
            "mean_score",
            "n_tied",
            "other_score",
        )
        return best_df.join(other_scores_df, "candidate").select(
            F.lit(metric).alias("objective"), *output_cols
        )

    def mean_scores(self, metric: str) -> dict[Classifier, float]:
        """Return each candidate's mean score, ordered from best to worst."""
        rows = sorted(
            self.ranking(metric).select("rank", "candidate", "mean_score").collect()
        )
        return {self.candidates[row.candidate]: row.mean_score for row in rows}

    def best(self, metric: str) -> Classifier:
        """Return the top-ranked candidate."""
        return next(iter(self.mean_scores(metric)))

    def out_of_fold(self, candidate: Classifier) -> DataFrame:
        """Return a candidate's out-of-fold score and ``fold`` for every example."""
        idx = self.candidates.index(candidate)
        return self.scores.filter(F.col("candidate") == idx).drop("candidate")


def search(
    candidates: Sequence[Classifier], examples: DataFrame | SplitExamples, folds: int
) -> SearchResult:
    """Cross-validate candidates of a single classifier type on stratified folds."""
    classifier_types = {type(candidate) for candidate in candidates}
    if len(classifier_types) != 1:
        raise ValueError("A search needs candidates of exactly one family")
    split = examples if isinstance(examples, SplitExamples) else SplitExamples(examples)
    scores = classifier_types.pop().cross_predict_all(candidates, split.in_folds(folds))
    fold_metrics = materialize(binary_metrics(scores, ["candidate", "fold"]))
    return SearchResult(list(candidates), folds, scores, fold_metrics)
