"""Streaming inference on incoming state profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.domain import MEASURE_COLUMNS
from tractwise.operators.census import parse_columns
from tractwise.operators.columns import select_columns
from tractwise.operators.features import assemble, feature_names
from tractwise.plans import preparation
from tractwise.plans.knn_studies import BASELINE
from tractwise.runtime import run_concurrently, materialize
from tractwise.streaming.job import StreamJob


class UnratedStateScoring(StreamJob):
    """Scores incoming states that have tracts but no rate, using the baseline k-NN classifier.

    The training examples, which also define the feature list, are saved before the first batch and
    stay the same across restarts, even if the sources change.
    """

    def __init__(self, sources: preparation.Sources, output: str, **options):
        super().__init__(sources.tracts.sparkSession, output, **options)
        if not self._table("examples").exists():
            self._save_inputs(sources)
        examples = self._table("examples").read()
        self._features = feature_names(examples)
        self._unrated = self._table("unrated").read()
        self._model = BASELINE.fit(examples)
        self.profile_features = [
            name for name in self._features if name not in MEASURE_COLUMNS
        ]

    def start(self, profile: DataFrame) -> StreamingQuery:
        column_types = dict.fromkeys(self.profile_features, "double")
        raw_features = select_columns(
            preparation.drop_description_row(profile), ["name", *column_types]
        )
        return self._start(parse_columns(raw_features, column_types), self._score)

    def result(self) -> DataFrame:
        return self._table("scores").read().filter("prediction IS NOT NULL")

    def unscorable(self) -> DataFrame:
        """Return the states that could not be scored due to a missing or invalid feature value."""
        return self._table("scores").read().filter("prediction IS NULL").select("name")

    def _save_inputs(self, sources: preparation.Sources) -> None:
        rollup, profile = run_concurrently(
            self.spark,
            lambda: materialize(preparation.state_rollup(sources.tracts)),
            lambda: preparation.clean_profile(sources.profile),
        )
        examples, _ = run_concurrently(
            self.spark,
            lambda: preparation.rate_free_examples(rollup, profile, sources.rates),
            lambda: self._table("unrated").replace(
                preparation.unrated(rollup, sources.rates)
            ),
        )
        self._table("examples").replace(examples)

    def _score(self, profiles: DataFrame, version: int) -> None:
        state_features = materialize(
            assemble(self._unrated.join(profiles, "name"), "name", self._features)
        )
        has_all_features = F.forall("features", F.isnotnull)
        scored = self._model.score(state_features.filter(has_all_features))
        unscored = state_features.filter(~has_all_features).select("name")
        results = scored.unionByName(unscored, allowMissingColumns=True)
        self._table("scores").append(results, version)
