"""Incremental state rollups over streams of new tracts or tract revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.domain import COUNT_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from tractwise.operators.revisions import latest_per_key
from tractwise.operators.summaries import (
    merge_partial_aggregates,
    summarize,
    to_partial_aggregates,
    with_summary,
)
from tractwise.plans.corrections import (
    PRECEDENCE,
    TRACT_KEY,
    current_tracts,
    open_tract_table,
)
from tractwise.runtime import run_concurrently, materialize
from tractwise.streaming.job import StreamJob

_STATE_KEY = ["state"]


class StateRollup(StreamJob):
    """Aggregates a stream of tract rows by state. Each batch upserts only the affected states."""

    def start(self, tracts: DataFrame) -> StreamingQuery:
        rollup = summarize(tracts, _STATE_KEY, COUNT_COLUMNS, FLAG_COLUMNS)
        return self._start(
            rollup, self._table("rollup", _STATE_KEY).upsert, mode="update"
        )

    def result(self) -> DataFrame:
        return self._table("rollup", _STATE_KEY).read()


class RevisedRollup(StreamJob):
    """Applies a stream of revisions to the rollup of the ``published`` tracts.

    Each state is stored with its partial aggregates (sums and counts). A batch retracts the stored
    rows of the revised tracts and adds their latest revisions, without reaggregating whole states.
    """

    def __init__(self, published: DataFrame, output: str, **options):
        super().__init__(published.sparkSession, output, **options)
        self._rollup = self._table("rollup", _STATE_KEY)
        self._tracts, _ = run_concurrently(
            self.spark,
            lambda: open_tract_table(published, f"{output}/revised_tracts"),
            lambda: self._start_rollup(published),
        )

    def start(self, revisions: DataFrame) -> StreamingQuery:
        return self._start(revisions, self._apply)

    def result(self) -> DataFrame:
        return self._rollup.read().select("state", "n_rows", *MEASURE_COLUMNS)

    def _start_rollup(self, published: DataFrame) -> None:
        if not self._rollup.exists():
            aggregates = merge_partial_aggregates(
                to_partial_aggregates(
                    published, _STATE_KEY, COUNT_COLUMNS, FLAG_COLUMNS
                ),
                _STATE_KEY,
            )
            self._rollup.replace(
                with_summary(aggregates, COUNT_COLUMNS, FLAG_COLUMNS), version=0
            )

    def _apply(self, revisions: DataFrame, version: int) -> None:
        revised_keys = materialize(revisions.select(TRACT_KEY).distinct())
        stored_tracts = materialize(self._tracts.read(version, only=revised_keys))
        # Published rows have no revision timestamp, so any revision takes precedence.
        candidates = stored_tracts.unionByName(revisions.select(*stored_tracts.columns))
        latest_tracts = materialize(latest_per_key(candidates, TRACT_KEY, PRECEDENCE))
        run_concurrently(
            self.spark,
            lambda: self._tracts.upsert(latest_tracts, version),
            lambda: self._adjust_rollup(stored_tracts, latest_tracts, version),
        )

    def _adjust_rollup(
        self, stored_tracts: DataFrame, latest_tracts: DataFrame, version: int
    ) -> None:
        retractions = to_partial_aggregates(
            current_tracts(stored_tracts),
            _STATE_KEY,
            COUNT_COLUMNS,
            FLAG_COLUMNS,
            sign=-1,
        )
        additions = to_partial_aggregates(
            current_tracts(latest_tracts), _STATE_KEY, COUNT_COLUMNS, FLAG_COLUMNS
        )
        deltas = materialize(
            merge_partial_aggregates(retractions.union(additions), _STATE_KEY)
        )
        previous_rollup = self._rollup.read(
            version, only=deltas.select("state")
        ).select(*deltas.columns)
        updated_rollup = with_summary(
            merge_partial_aggregates(previous_rollup.union(deltas), _STATE_KEY),
            COUNT_COLUMNS,
            FLAG_COLUMNS,
        )
        self._rollup.upsert(updated_rollup, version, delete=F.col("n_rows") == 0)
