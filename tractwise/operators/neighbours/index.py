"""Build a k-NN index on training examples, select the join strategy and tune the probe count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.schema import require_columns
from tractwise.operators.broadcasting import broadcast_limit, total_bytes
from tractwise.operators.neighbours.broadcast import BroadcastSearch
from tractwise.operators.neighbours.shuffled import ShuffledSearch
from tractwise.operators.neighbours.voronoi import PROBE_ALL
from tractwise.operators.splits import draw_sample
from tractwise.runtime import ship_package

# Candidate probe counts and query sample size for tuning the approximate search.
TRIAL_PROBES = (0, 1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 24, 32, 64, 128, PROBE_ALL)
TRIAL_QUERIES = 256


class TooFewExamplesError(ValueError):
    """Raised when there are fewer training examples than requested neighbours."""


def knn_join(
    queries: DataFrame, train: DataFrame, k: int, recall: float | None = None
) -> DataFrame:
    """Join each query to its k nearest training rows; approximate if given a target ``recall``."""
    index = NeighbourIndex(train, k)
    return index.search(queries, index.probes_for_recall(queries, recall))


class NeighbourIndex:
    """A reusable index of training examples for k-nearest-neighbour searches.

    Distances are Euclidean, with ties broken by ascending name. With ``across_folds``, both sides
    need a ``fold`` column and rows in the query's own fold are excluded. ``block_rows`` forces the
    shuffle strategy and caps the number of training rows per task.
    """

    def __init__(
        self,
        train: DataFrame,
        k: int,
        across_folds: bool = False,
        block_rows: int | None = None,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.k = k
        self._fold = ["fold"] if across_folds else []
        require_columns(
            train, ["name", "label", "features", *self._fold], "The training table"
        )
        train = train.select("name", "label", "features", *self._fold)
        num_rows, num_features, size_bytes = self._measure(train)
        ship_package(train.sparkSession)
        if block_rows is None and size_bytes < broadcast_limit(train.sparkSession):
            self._plan = BroadcastSearch(train, k)
        else:
            self._plan = ShuffledSearch(train, k, num_rows, num_features, block_rows)

    def nearest(
        self, queries: DataFrame, probes: int | Column = PROBE_ALL
    ) -> DataFrame:
        """Replace each query's ``features`` with ``neighbours``: k structs, nearest first.

        Each struct has ``neighbour``, ``neighbour_label`` and ``distance``. Duplicate queries are
        preserved. ``probes`` limits the number of cells searched beyond the query's own. A limited
        search may miss true neighbours, but still returns k distinct rows with exact distances.
        """
        require_columns(queries, ["name", "features", *self._fold], "The query table")
        return self._plan.nearest(
            queries.withColumn("_probes", F.lit(probes).cast("long"))
        )

    def search(self, queries: DataFrame, probes: int | Column = PROBE_ALL) -> DataFrame:
        """Explode the result of ``nearest`` into one row per query and ``rank``."""
        neighbours_df = self.nearest(queries, probes)
        exploded_df = neighbours_df.selectExpr(
            "*", "posexplode(neighbours) AS (_at, _hit)"
        )
        return exploded_df.selectExpr(
            "* EXCEPT (neighbours, _at, _hit)", "_at + 1 AS rank", "_hit.*"
        )

    def probes_for_recall(self, queries: DataFrame, recall: float | None) -> int:
        """Return the smallest candidate probe count that achieves ``recall``, or ``PROBE_ALL``.

        Recall is estimated on a sample of queries against their exact neighbours, and must meet
        the target with a margin of two standard errors.
        """
        if recall is None:
            return PROBE_ALL
        sample = draw_sample(queries, TRIAL_QUERIES, queries.count())
        probes = F.explode(F.lit(list(TRIAL_PROBES))).alias("probes")
        trials = sample.select("name", "features", *self._fold, probes)
        kth_distance = F.col("neighbours")[self.k - 1]["distance"]
        hit_count_sql = (
            "size(filter(neighbours, found -> found.distance <= true_radius))"
        )
        lower_bounds = (
            self.nearest(trials, F.col("probes"))
            .withColumn(
                "true_radius", F.min(kth_distance).over(Window.partitionBy("name"))
            )
            .selectExpr("probes", f"{hit_count_sql} / {self.k} AS recall")
            .groupBy("probes")
            .agg(F.expr("avg(recall) - 2 * stddev_pop(recall) / sqrt(count(*))"))
        )
        return min(
            (n for n, bound in lower_bounds.collect() if bound >= recall),
            default=PROBE_ALL,
        )

    def _measure(self, train: DataFrame) -> tuple[int, int, int]:
        """Return row, feature and byte counts after checking that every query has k candidates."""
        agg_exprs = (F.count("*"), F.max(F.size("features")), total_bytes(train))
        fold_stats = (
            train.groupBy(*self._fold).agg(*agg_exprs).drop(*self._fold).collect()
        )
        row_counts, feature_counts, byte_counts = (
            zip(*fold_stats) if fold_stats else ((), (), ())
        )
        num_available = sum(sorted(row_counts)[:-1] if self._fold else row_counts)
        if num_available < self.k:
            raise TooFewExamplesError(
                f"k is {self.k}, but there are only {num_available} training examples"
            )
        return sum(row_counts), max(feature_counts), sum(byte_counts)
