import threading
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    collect_arrays,
    assert_matches_sql,
    assert_same_rows,
    make_examples_df,
    get_physical_plan,
    rows,
)
from tractwise.functions.arrays import as_vectors, unpack_rows
from tractwise.models.knn import Knn
from tractwise.operators.features import standardize
from tractwise.operators.joins import salted_cogroup
from tractwise.operators.neighbours import NeighbourIndex, TooFewExamplesError, knn_join
from tractwise.operators.neighbours.block import Block, drop_excess_duplicates
from tractwise.operators.neighbours.cell_map import CellMap
from tractwise.operators.neighbours.parties import WAITING
from tractwise.operators.neighbours.voronoi import (
    PROBE_ALL,
    Cells,
    PointSet,
    TopKNeighbours,
)
from tractwise.operators.splits import train_test
from tractwise.queries import neighbours as queries
from tractwise.queries.neighbours_sql import LEAKAGE_COMPARISON, STANDALONE_KNN_STUDY
from tractwise.runtime import materialize

POINT_GENERATORS = {
    "cloud": lambda rng, n: rng.normal(size=(n, 6)),
    "lattice full of ties": lambda rng, n: rng.integers(0, 5, size=(n, 3)).astype(
        float
    ),
    "a third copies": lambda rng, n: rng.normal(size=(n, 2))
    * (rng.random((n, 1)) > 1 / 3),
    "all the same": lambda rng, n: np.ones((n, 2)),
    "heavy tail": lambda rng, n: rng.lognormal(0, 6, (n, 1)) * [1, 2]
    + rng.random((n, 2)),
    "tight clumps far out": lambda rng, n: rng.integers(1, 4, (n, 1)) * 1e9
    + rng.random((n, 4)),
    "beyond single precision": lambda rng, n: rng.normal(size=(n, 3)) * 1e30,
    "below single precision": lambda rng, n: rng.normal(size=(n, 3)) * 1e-21,
}


def pairwise_distances(query_vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(query_vectors[:, None] - points).sum(axis=2))


def brute_force_knn(distances: np.ndarray, k: int) -> list[tuple]:
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return [
        (f"e{query:06d}", rank + 1, f"e{point:06d}", float(distances[query, point]))
        for (query, rank), point in np.ndenumerate(nearest)
    ]


def select_neighbour_columns(df):
    return df.select("name", "rank", "neighbour", "distance")


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.sampled_from(list(POINT_GENERATORS)),
    st.integers(1, 1500),
    st.integers(1, 40),
    st.integers(0, 999),
)
def test_block_search_matches_brute_force(shape, size, k, seed):
    rng = np.random.default_rng(seed)
    points = POINT_GENERATORS[shape](rng, size)
    query_vectors = POINT_GENERATORS[shape](rng, 50)
    top_k = TopKNeighbours(query_vectors, PointSet(points), k, np.full(50, np.inf))
    top_k.search(np.full(50, PROBE_ALL))
    expected = np.argsort(
        pairwise_distances(query_vectors, points), axis=1, kind="stable"
    )[:, :k]
    assert np.array_equal(top_k.point, expected.ravel())


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_shuffle_join_matches_brute_force(spark, as_if_large, shape):
    rng = np.random.default_rng(3)
    points = POINT_GENERATORS[shape](rng, 500)
    query_vectors = POINT_GENERATORS[shape](rng, 150)
    query_vectors[0], query_vectors[1, 0] = -1e12, np.inf
    index = NeighbourIndex(make_examples_df(spark, points), k=7, block_rows=40)
    result_df = index.search(make_examples_df(spark, query_vectors))
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 7),
    )


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_broadcast_join_matches_brute_force(spark, shape):
    rng = np.random.default_rng(8)
    points = POINT_GENERATORS[shape](rng, 900)
    query_vectors = POINT_GENERATORS[shape](rng, 150)
    query_vectors[0], query_vectors[1, 0] = -1e12, np.inf
    result_df = knn_join(
        make_examples_df(spark, query_vectors), make_examples_df(spark, points), 7
    )
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 7),
    )


def test_neighbour_lists_are_merged_incrementally_without_window(spark, monkeypatch):
    monkeypatch.setattr("tractwise.operators.neighbours.shuffled._MERGED_LISTS", 3)
    rng = np.random.default_rng(3)
    points, query_vectors = (
        POINT_GENERATORS["lattice full of ties"](rng, size) for size in (300, 60)
    )
    index = NeighbourIndex(make_examples_df(spark, points), k=7, block_rows=40)
    result_df = index.search(make_examples_df(spark, query_vectors))
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 7),
    )
    assert "Window" not in get_physical_plan(result_df)


@pytest.mark.parametrize("merged_hits", [1 << 20, 8000])
def test_cross_block_queries_are_packed_into_batches(spark, monkeypatch, merged_hits):
    module = "tractwise.operators.neighbours.shuffled"
    monkeypatch.setattr(f"{module}._MERGED_HITS", merged_hits)
    points, query_vectors = np.random.default_rng(13).normal(size=(2, 1000, 6))
    index = NeighbourIndex(make_examples_df(spark, points), k=5, block_rows=250)
    with patch(f"{module}.salted_cogroup", wraps=salted_cogroup) as cogroup_spy:
        result_df = index.search(make_examples_df(spark, query_vectors))
    home_block_count, *cross_block_counts = (
        call.args[0].count() for call in cogroup_spy.call_args_list
    )
    assert (
        home_block_count == 1000
        and len(cross_block_counts) == 2
        and max(cross_block_counts) < 100
    )
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 5),
    )


@pytest.mark.parametrize(
    ("block_rows", "keeps_features"), [(200, [False]), (40, [True, False])]
)
def test_pending_batches_drop_features_in_final_search_round(
    spark, block_rows, keeps_features
):
    points, query_vectors = np.random.default_rng(14).normal(size=(2, 300, 6))
    index = NeighbourIndex(make_examples_df(spark, points), k=5, block_rows=block_rows)
    plan = index._plan
    with patch.object(
        plan, "_search_elsewhere", wraps=plan._search_elsewhere
    ) as search_spy:
        result_df = index.search(make_examples_df(spark, query_vectors))
    pending_tables = (
        call.args[0].filter(f"_role = {WAITING}").toArrow()
        for call in search_spy.call_args_list
    )
    batches_by_round = (
        [unpack_rows([batch]) for batch in table["_rows"]] for table in pending_tables
    )
    has_features = [
        any("features" in batch.column_names for batch in batches)
        for batches in batches_by_round
    ]
    assert has_features == keeps_features
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 5),
    )


def test_oversized_cells_are_sharded_without_losing_neighbours(spark, monkeypatch):
    monkeypatch.setattr("tractwise.operators.neighbours.cell_map.MAX_PARTS", 2)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 2))
    query_vectors = rng.normal(size=(60, 2))
    index = NeighbourIndex(make_examples_df(spark, points), k=25, block_rows=20)
    result_df = index.search(make_examples_df(spark, query_vectors))
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 25),
    )


@pytest.mark.parametrize("shape", ["cloud", "lattice full of ties", "heavy tail"])
def test_two_level_partitioning_preserves_neighbours(spark, monkeypatch, shape):
    monkeypatch.setattr("tractwise.operators.neighbours.cell_map.MAX_PARTS", 8)
    rng = np.random.default_rng(9)
    points = POINT_GENERATORS[shape](rng, 3000)
    query_vectors = POINT_GENERATORS[shape](rng, 200)
    query_vectors[0], query_vectors[1, 0] = -1e12, np.inf
    index = NeighbourIndex(make_examples_df(spark, points), k=5, block_rows=200)
    result_df = index.search(make_examples_df(spark, query_vectors))
    assert_same_rows(
        select_neighbour_columns(result_df),
        brute_force_knn(pairwise_distances(query_vectors, points), 5),
    )


def test_two_level_partitioning_limits_cell_size(spark, monkeypatch):
    monkeypatch.setattr("tractwise.operators.neighbours.cell_map.MAX_PARTS", 16)
    train_df = make_examples_df(
        spark, np.random.default_rng(10).normal(size=(10_000, 3))
    )
    assigned_df = CellMap(train_df, rows=10_000, width=3, cell_rows=100).locate(
        train_df
    )
    assert max(size for _, size in rows(assigned_df.groupBy("_cell").count())) < 400


@pytest.mark.parametrize("block_rows", [None, 100])
def test_cross_fold_search_excludes_same_fold_neighbours(spark, block_rows):
    rng = np.random.default_rng(5)
    points = POINT_GENERATORS["a third copies"](rng, 600)
    folds = rng.integers(0, 3, 600)
    examples_df = make_examples_df(spark, points, fold=folds)
    index = NeighbourIndex(examples_df, k=4, across_folds=True, block_rows=block_rows)
    result_df = index.search(examples_df)
    distances = np.where(
        folds[:, None] == folds, np.inf, pairwise_distances(points, points)
    )
    assert_same_rows(select_neighbour_columns(result_df), brute_force_knn(distances, 4))


def test_deduplication_skips_shuffle_when_duplicates_are_within_limit(spark):
    examples_df = make_examples_df(spark, np.repeat(np.arange(50), 3))
    deduplicated_df = drop_excess_duplicates(examples_df, 3)
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert rows(deduplicated_df) == rows(examples_df)


def test_deduplication_does_not_recompute_hash_in_null_filter(spark):
    plan = get_physical_plan(
        drop_excess_duplicates(materialize(make_examples_df(spark, [1, 1, 1, 2])), 2)
    )
    assert not [
        line for line in plan.splitlines() if "isnotnull" in line and "xxhash64" in line
    ]


@pytest.mark.parametrize("buckets", [1 << 16, 2])
def test_deduplication_drops_only_duplicates_beyond_k(spark, monkeypatch, buckets):
    monkeypatch.setattr("tractwise.operators.neighbours.block._COPY_BUCKETS", buckets)
    same_feature_rows = [(name, 0, [1.0], 0) for name in ("d", "b", None, "c", "a")]
    identical_rows = [("e", 1, [2.0], None)] * 4
    null_rows = [(name, None, None, 0) for name in "fghi"]
    unique_rows = [("j", 0, [1.0], 1), *((f"k{i}", 1, [i + 3.0], 0) for i in range(20))]
    schema = "name string, label int, features array<double>, fold int"
    train_df = spark.createDataFrame(
        same_feature_rows + identical_rows + null_rows + unique_rows, schema
    )
    expected = [
        same_feature_rows[1],
        same_feature_rows[2],
        same_feature_rows[4],
        *identical_rows[:3],
        *null_rows[:3],
        *unique_rows,
    ]
    assert_same_rows(drop_excess_duplicates(train_df, 3), expected)
    assert rows(drop_excess_duplicates(train_df.limit(0), 3)) == []


def test_duplicate_queries_are_preserved_in_broadcast_and_shuffle_plans(spark):
    points = np.random.default_rng(11).normal(size=(200, 3))
    train_df = make_examples_df(spark, points)
    query_df = make_examples_df(spark, points[:20] + 0.1)
    expected = brute_force_knn(pairwise_distances(points[:20] + 0.1, points), 3) * 2
    for block_rows in (None, 30):
        result_df = NeighbourIndex(train_df, k=3, block_rows=block_rows).search(
            query_df.union(query_df)
        )
        assert_same_rows(select_neighbour_columns(result_df), expected)


def test_probe_count_limits_cells_searched_per_query():
    points = np.random.default_rng(12).normal(size=(2000, 16))
    cells = Cells.around(points, 40)
    candidates = cells.within_reach(
        points, cells.locate(points), np.full(2000, 9.0), np.full(2000, 4)
    )
    nearest = np.argsort(pairwise_distances(points, cells.centres), axis=1)[:, 1:5]
    assert np.array_equal(candidates.cell, nearest.ravel())


def test_too_few_training_examples_raises_error(spark):
    with pytest.raises(TooFewExamplesError, match="k is 5, but there are only 4"):
        Knn(5).fit(make_examples_df(spark, range(4)))
    with pytest.raises(TooFewExamplesError, match="only 0"):
        Knn(1).fit(make_examples_df(spark, range(4)).limit(0))
    with pytest.raises(TooFewExamplesError, match="only 2"):
        Knn(3).cross_predict(make_examples_df(spark, range(5), fold=[0, 0, 0, 1, 1]))


def test_empty_query_set_returns_no_neighbours(spark, either_size):
    train_df = make_examples_df(spark, range(9))
    assert knn_join(train_df.limit(0), train_df, 3, recall=0.9).count() == 0


@pytest.mark.parametrize(
    ("query", "k", "weights", "probability", "prediction"),
    [
        (2.5, 5, "uniform", 0.4, 0),
        (2.5, 5, "distance", 0.768335, 1),
        (0.0, 3, "uniform", 2 / 3, 1),
        (0.0, 3, "distance", 0.0, 0),
        (0.5, 2, "distance", 0.5, 0),
    ],
)
def test_votes(spark, query, k, weights, probability, prediction):
    train_df = make_examples_df(spark, [0, 1, 3, 7, 8], [0, 1, 1, 0, 0])
    scored_df = (
        Knn(k, weights)
        .fit(train_df)
        .score(make_examples_df(spark, [query]).drop("label"))
    )
    assert rows(scored_df, "probability", "prediction") == [
        pytest.approx((probability, prediction))
    ]


def test_scoring_against_small_training_set_avoids_shuffle(spark):
    examples_df = make_examples_df(spark, range(30))
    plan = get_physical_plan(Knn().fit(examples_df).score(examples_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_knn_study_with_shuffle_plan_matches_sql(spark, as_if_large, awkward_dir):
    report_df = queries.standalone_knn_study(spark, awkward_dir)
    assert_matches_sql(report_df, STANDALONE_KNN_STUDY, awkward_dir)


def test_leakage_variants_are_fitted_sequentially(spark, awkward_dir, monkeypatch):
    original_fit, threads = Knn.fit, []

    def fit_spy(knn: Knn, train_df):
        threads.append(threading.current_thread())
        return original_fit(knn, train_df)

    monkeypatch.setattr(Knn, "fit", fit_spy)
    report_df = queries.leakage_comparison(spark, awkward_dir)
    assert threads == [threading.current_thread()] * 4
    assert_matches_sql(report_df, LEAKAGE_COMPARISON, awkward_dir)


def validate_and_compute_recall(result_df, test_df, train_df, k: int) -> float:
    """Assert that each query has k distinct neighbours with correct distances; return recall@k."""
    query_names, query_vectors = collect_arrays(test_df, "name", "features")
    train_names, points = collect_arrays(train_df, "name", "features")
    distances = pairwise_distances(query_vectors, points)
    _, ranks, neighbours, reported_distances = map(
        np.array, zip(*rows(select_neighbour_columns(result_df)))
    )
    assert np.array_equal(ranks, np.tile(np.arange(1, k + 1), len(query_names)))
    neighbours = np.searchsorted(train_names, neighbours).reshape(-1, k)
    assert all(len(set(row)) == k for row in neighbours)
    true_distances = np.take_along_axis(distances, neighbours, axis=1)
    assert reported_distances == pytest.approx(true_distances.ravel())
    return np.mean(true_distances <= np.sort(distances, axis=1)[:, [k - 1]])


def test_fewer_probes_trade_recall_for_search_cost(spark, either_size):
    rng = np.random.default_rng(6)
    train_df, test_df = (
        make_examples_df(spark, rng.normal(size=(size, 16))) for size in (8000, 400)
    )
    index = NeighbourIndex(train_df, k=10)
    probes = index.probes_for_recall(test_df, 0.93)
    assert probes <= 5
    result_df = index.search(test_df, probes)
    assert 0.9 <= validate_and_compute_recall(result_df, test_df, train_df, 10) < 1
    repartitioned_result_df = NeighbourIndex(train_df.repartition(3), k=10).search(
        test_df.repartition(5), probes
    )
    assert rows(repartitioned_result_df) == rows(result_df)


def test_approximate_join_recall_is_at_least_90_percent(
    spark, medium_dir, medium_examples
):
    train_df, test_df = train_test(standardize(medium_examples))
    assert (
        validate_and_compute_recall(
            queries.knn_join_approx(spark, medium_dir), test_df, train_df, 20
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approximate_predictions_are_close_to_exact_predictions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approximate, exact = (
        np.array(collect_arrays(query(spark, data_dir), "probability", "prediction"))
        for query in (queries.knn_classify_approx, queries.knn_classify)
    )
    assert np.abs(approximate - exact).mean(axis=1).max() <= 0.05


def profile_search_memory(
    points: np.ndarray, query_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Run a block search and return the neighbour IDs and peak memory allocation in MiB."""
    point_ids = np.arange(len(points))
    train_columns = {
        "neighbour": point_ids,
        "neighbour_label": point_ids % 2,
        "_point": as_vectors(points),
    }
    query_table = pa.table(
        {
            "features": as_vectors(query_vectors),
            "_probes": np.full(len(query_vectors), PROBE_ALL),
        }
    )
    block = Block(pa.table(train_columns))
    tracemalloc.start()
    try:
        neighbours, _ = block.search(query_table, k)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return (
        neighbours.flatten().field("neighbour").to_numpy().reshape(-1, k),
        peak_bytes / 2**20,
    )


def test_search_memory_is_bounded_when_many_queries_probe_all_cells():
    points, query_vectors = np.random.default_rng(0).normal(size=(2, 24_000, 24))
    neighbours, peak_mib = profile_search_memory(points, query_vectors, 5)
    assert np.array_equal(
        neighbours[::600],
        np.argsort(pairwise_distances(query_vectors[::600], points))[:, :5],
    )
    assert peak_mib < 100


def test_search_memory_is_bounded_with_many_distance_ties():
    neighbours, peak_mib = profile_search_memory(np.eye(120), np.zeros((2000, 120)), 20)
    assert np.array_equal(neighbours, np.tile(np.arange(20), (2000, 1)))
    assert peak_mib < 100
