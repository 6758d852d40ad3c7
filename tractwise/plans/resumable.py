"""Run the k-NN study in checkpointed stages so that an interrupted run can resume."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tractwise.models.knn import Knn
from tractwise.operators.splits import holdout, sides
from tractwise.plans import preparation
from tractwise.plans.knn_studies import search_grid
from tractwise.runtime import create_literal_df
from tractwise.sources.locations import Source
from tractwise.sources.tables import save_table
from tractwise.sources.versioned import VersionedTable

# Stages in execution order, each mapped to the predicate for n_positive in the progress report.
STAGES = {
    "rollup": None,
    "merged": "obese = 1",
    "split": "split = 'test' AND label = 1",
    "search": None,
    "scores": "prediction = 1",
}

_LEDGER_SCHEMA = "stage string, stage_no int, run_no int"


@dataclass(frozen=True)
class StagedStudy:
    """A resumable study that records each stage in a ledger once its table is fully written.

    Each stage's table is saved at ``<output>/<stage>``.
    """

    spark: SparkSession
    source: Source
    output: str

    def run(self, stop_after: str | None = None) -> None:
        """Run the pending stages, up to and including ``stop_after`` if given."""
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(
                f"There is no stage {stop_after}; the stages are {', '.join(STAGES)}"
            )
        builders = (self._rollup, self._merged, self._split, self._search, self._scores)
        completed_stages = {entry.stage: entry.run_no for entry in self._entries()}
        run_no = max(completed_stages.values(), default=0) + 1
        for stage_no, (stage, build) in enumerate(
            zip(STAGES, builders, strict=True), start=1
        ):
            if stage not in completed_stages:
                save_table(build(), f"{self.output}/{stage}")
                entry = create_literal_df(
                    self.spark, [(stage, stage_no, run_no)], _LEDGER_SCHEMA
                )
                self._ledger().append(entry, version=stage_no)
            if stage == stop_after:
                break

    def table(self, stage: str) -> DataFrame:
        """Read a stage's output table."""
        return self.spark.read.parquet(f"{self.output}/{stage}")

    def progress(self) -> DataFrame:
        """Report the run number, ``n_rows`` and ``n_positive`` for each completed stage."""
        schema = f"{_LEDGER_SCHEMA}, n_rows bigint, n_positive bigint"
        stage_reports = [create_literal_df(self.spark, [], schema)]
        for stage, stage_no, run_no in self._entries():
            positive_count_sql = (
                f"count_if({STAGES[stage]})" if STAGES[stage] else "NULL"
            )
            select_exprs = (
                f"'{stage}'",
                str(stage_no),
                str(run_no),
                "count(*)",
                positive_count_sql,
            )
            stage_reports.append(self.table(stage).selectExpr(*select_exprs))
        return reduce(DataFrame.union, stage_reports)

    def _ledger(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/ledger")

    def _entries(self) -> list:
        return self._ledger().read().collect() if self._ledger().exists() else []

    def _rollup(self) -> DataFrame:
        return preparation.state_rollup(
            preparation.read_tracts(self.spark, self.source)
        )

    def _merged(self) -> DataFrame:
        profile = preparation.clean_profile(
            preparation.read_profile(self.spark, self.source)
        )
        rates = preparation.prune_rates(preparation.read_rates(self.spark, self.source))
        return preparation.merge_states(self.table("rollup"), profile, rates)

    def _split(self) -> DataFrame:
        return holdout(self.table("merged").selectExpr("name", "obese AS label"))

    def _search(self) -> DataFrame:
        return search_grid(preparation.study_examples(self.table("merged"))).ranking(
            "f1"
        )

    def _scores(self) -> DataFrame:
        best_params = self.table("search").filter("rank = 1").first()
        examples = preparation.study_examples(self.table("merged"))
        train, test = sides(examples.join(self.table("split").drop("label"), "name"))
        return Knn(best_params.k, best_params.weights).fit(train).score(test)


def resume_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Start or resume the k-NN study at ``output`` and return its progress report."""
    study = StagedStudy(spark, source, output)
    study.run()
    return study.progress()
