import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from tests.helpers import (
    collect_arrays,
    assert_matches_sql,
    make_examples_df,
    pairwise_auc,
    rows,
    run_sql,
)
from tractwise.models.forest import Growth, build_binned_blocks
from tractwise.models.nodes import VOTE_SCALE, TreeBuilder, descend
from tractwise.models.trees import BoostedTrees, RandomForest, TreeModel
from tractwise.operators.features import assemble, feature_names, keep_features
from tractwise.operators.joins import salted_cogroup
from tractwise.operators.splits import sample_by_hash_threshold
from tractwise.plans import preparation
from tractwise.queries import classifiers as queries
from tractwise.queries.correlations_sql import STRONGEST_PREDICTORS
from tractwise.queries.merging_sql import GROUP_SUM, HOLDOUT_SPLIT, JOIN_LOSS_REPORT

SMALL_FOREST = RandomForest(trees=12, grove_trees=6)


@pytest.fixture(scope="module")
def planted(spark):
    """Build examples where x1 determines the label, x4 is constant and the rest are noise."""
    vectors = np.random.default_rng(0).normal(size=(300, 5)) * [1, 1, 1, 1, 0]
    return make_examples_df(spark, vectors, vectors[:, 1] > 0, fold=np.arange(300) % 2)


@pytest.fixture(scope="module")
def model(planted):
    return SMALL_FOREST.fit(planted)


def test_informative_feature_ranks_first(spark, model):
    ranking = rows(
        model.importances(spark), "rank", "feature", "feature_no", "importance"
    )
    assert ranking[0][:3] == (1, "x1", 2) and ranking[-1] == (5, "x4", 5, 0)
    assert sum(importance for *_, importance in ranking) == pytest.approx(1)


def test_seeded_forest_is_independent_of_partitioning(planted, model):
    refitted = SMALL_FOREST.fit(planted.repartition(7))
    assert rows(refitted.score(planted)) == rows(model.score(planted))


def test_reloaded_model_keeps_scores_and_resolves_features_by_name(
    spark, planted, model, tmp_path
):
    model.save(spark, str(tmp_path))
    reloaded = TreeModel.load(spark, str(tmp_path))
    reordered = keep_features(planted, ["x4", "x3", "x2", "x1", "x0"])
    assert rows(reloaded.score(reordered)) == rows(model.score(planted))
    with pytest.raises(ValueError, match="x4"):
        reloaded.score(keep_features(planted, ["x0", "x1", "x2", "x3"]))


def test_large_saved_forest_scores_from_files(
    spark, planted, model, tmp_path, monkeypatch
):
    model.save(spark, str(tmp_path))
    monkeypatch.setattr("tractwise.models.trees.RESIDENT_NODES", 0)
    scored = TreeModel.load(spark, str(tmp_path)).score(planted)
    assert any(str(tmp_path) in file for file in scored.inputFiles())
    assert rows(scored) == rows(model.score(planted))


def test_saving_boosted_trees_overwrites_saved_forest(spark, planted, model, tmp_path):
    boosted = BoostedTrees(trees=2).fit(planted)
    for tree_model in (model, boosted):
        tree_model.save(spark, str(tmp_path))
    assert rows(TreeModel.load(spark, str(tmp_path)).score(planted)) == rows(
        boosted.score(planted)
    )


def test_single_class_forest_has_no_splits(spark):
    examples = make_examples_df(spark, range(9))
    forest = SMALL_FOREST.fit(examples)
    assert set(rows(forest.score(examples), "probability", "prediction")) == {(0, 0)}
    assert rows(forest.importances(spark), "importance") == [(0,)]


def test_trees_are_fully_grown_on_large_dataset(spark):
    values = np.arange(40_000) % 2.0
    values[:20] = np.arange(2, 22)
    labels = (values >= 2) & (values % 2 == 0)
    rare_examples = make_examples_df(spark, values[:20], labels[:20])
    forest = RandomForest(trees=25, max_bins=256).fit(
        make_examples_df(spark, values, labels)
    )
    # Separating 20 adjacent values with alternating labels requires single-row leaves.
    assert (
        np.mean(
            np.equal(
                *collect_arrays(forest.score(rare_examples), "label", "prediction")
            )
        )
        >= 0.8
    )


def test_large_training_set_is_not_downsampled(spark):
    # Class 1 has 100 rows, each with a unique feature value. The bulk of the table has x = 0.
    exprs = "if(id < 200, id + 1, 0) AS x", "int(id < 200 AND id % 2 = 0) AS label"
    df = spark.range(600_000).selectExpr("string(id) AS name", *exprs)
    examples = assemble(df, "name", ["x"], carry=["label"])
    forest = RandomForest(trees=4, max_bins=1024, max_depth=200).fit(examples)
    (probabilities,) = collect_arrays(
        forest.score(examples.filter("label = 1")), "probability"
    )
    # A bootstrap sample contains about 63% of the distinct training examples.
    assert probabilities.mean() > 0.55


def test_distributed_subtrees_score_as_complete_trees(
    spark, planted, monkeypatch, tmp_path
):
    monkeypatch.setattr("tractwise.models.forest.BRANCH_ROWS", 100)
    forest = RandomForest(trees=8).fit(planted)
    assert len(forest.groves[0].resident) > 2 * 8
    assert (
        np.mean(np.equal(*collect_arrays(forest.score(planted), "label", "prediction")))
        > 0.98
    )
    forest.save(spark, str(tmp_path))
    monkeypatch.setattr("tractwise.models.trees.RESIDENT_NODES", 0)
    duplicated = planted.union(planted)
    assert rows(TreeModel.load(spark, str(tmp_path)).score(duplicated)) == rows(
        forest.score(duplicated)
    )


def test_examples_with_identical_bins_are_deduplicated_for_training(spark):
    def count_stored_bytes(size: int) -> int:
        examples = make_examples_df(spark, np.arange(size) / size, np.arange(size) % 2)
        return sum(
            len(block.rows)
            for block in build_binned_blocks(examples, [[0.3, 0.6]]).collect()
        )

    assert count_stored_bytes(20_000) == count_stored_bytes(20)


def test_split_minimizes_gini_impurity():
    def weighted_gini(mask: np.ndarray) -> float:
        positive_weight = weights[mask] @ labels[mask]
        total_weight = weights[mask].sum()
        return 2 * positive_weight * (total_weight - positive_weight) / total_weight

    rng = np.random.default_rng(0)
    bins = rng.integers(8, size=(200, 2))
    weights = rng.integers(1, 4, 200).astype(float)
    labels = (bins[:, 1] + rng.normal(size=200) > 4).astype(int)
    masks = {
        (feature, threshold): bins[:, feature] <= threshold
        for feature in range(2)
        for threshold in range(7)
    }
    impurity = {
        split: weighted_gini(mask) + weighted_gini(~mask)
        for split, mask in masks.items()
    }
    best = min(impurity, key=impurity.get)
    stump = TreeBuilder(width=2, bins=8, depth=1, seed=[0])
    stump.grow(bins, labels, weights)
    assert stump.nodes[["feature", "cut"]][0].item() == best
    assert stump.gains.sum() == pytest.approx(
        weighted_gini(weights > 0) - impurity[best]
    )
    leaf_probs = [
        np.average(labels[m], weights=weights[m]) for m in (masks[best], ~masks[best])
    ]
    votes = stump.nodes["vote"][descend(stump.nodes, bins)]
    assert votes / VOTE_SCALE == pytest.approx(np.where(masks[best], *leaf_probs))


def test_tree_groups_share_training_passes(planted, monkeypatch):
    monkeypatch.setattr("tractwise.models.forest.BRANCH_ROWS", 200)
    with patch.object(
        Growth, "_next_level", autospec=True, side_effect=Growth._next_level
    ) as level_spy:
        RandomForest(trees=4, grove_trees=1, max_depth=2).fit(planted)
    assert level_spy.call_count == 2


def test_small_node_splits_match_full_histogram_splits_with_bounded_memory():
    rng = np.random.default_rng(0)
    bins = rng.integers(256, size=(6000, 16), dtype="u1")
    labels = rng.integers(2, size=6000)
    weights = rng.integers(1, 4, 6000).astype(float)
    tree, reference = (
        TreeBuilder(width=16, bins=256, depth=30, seed=[0]) for _ in range(2)
    )
    tracemalloc.start()
    tree.grow(bins, labels, weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 << 20
    while len(reference.buds):
        reference.split(
            reference.best_splits(reference.histograms(bins.T.copy(), labels, weights))
        )
    assert np.array_equal(tree.nodes, reference.nodes) and np.array_equal(
        tree.gains, reference.gains
    )


def test_scoring_shuffles_rows_in_packed_blocks(planted, model, monkeypatch):
    monkeypatch.setattr("tractwise.models.forest._SCORED_ROWS", 20_000)
    spilled_model = replace(
        model, groves=[replace(group, resident=None) for group in model.groves]
    )
    replicated = planted.selectExpr("*", "explode(sequence(1, 120)) AS copy").coalesce(
        1
    )
    with patch(
        "tractwise.models.forest.salted_cogroup", wraps=salted_cogroup
    ) as cogroup_spy:
        scored = spilled_model.score(replicated)
    # The 36,000 rows are packed into two blocks, and each tree is stored as a single subtree.
    assert cogroup_spy.call_args.args[0].count() == 2 * SMALL_FOREST.trees
    assert rows(scored) == rows(model.score(replicated))
    assert spilled_model.score(planted.filter("name = ''")).isEmpty()


def test_reloaded_forest_scores_with_single_cogroup(
    spark, planted, model, tmp_path, monkeypatch
):
    model.save(spark, str(tmp_path))
    monkeypatch.setattr("tractwise.models.trees.RESIDENT_NODES", 0)
    with patch(
        "tractwise.models.forest.salted_cogroup", wraps=salted_cogroup
    ) as cogroup_spy:
        TreeModel.load(spark, str(tmp_path)).score(planted)
    assert cogroup_spy.call_count == 1 < len(model.groves)


def test_max_training_rows_uses_seeded_sample(planted):
    sample = sample_by_hash_threshold(planted, 40, 300)
    capped_model = replace(SMALL_FOREST, max_training_rows=40).fit(
        planted.repartition(3)
    )
    assert sample.count() == 40
    assert rows(capped_model.score(planted)) == rows(
        SMALL_FOREST.fit(sample).score(planted)
    )


def test_large_tree_groups_spill_without_changing_scores(planted, model, monkeypatch):
    monkeypatch.setattr("tractwise.models.trees.RESIDENT_NODES", 0)
    spilled_model = SMALL_FOREST.fit(planted)
    assert [group.resident for group in spilled_model.groves] == [None] * 2
    assert rows(spilled_model.score(planted)) == rows(model.score(planted))


@pytest.mark.parametrize("classifier", [SMALL_FOREST, BoostedTrees(trees=3)])
def test_every_example_is_scored_once_out_of_fold(planted, classifier):
    names, labels, predictions = collect_arrays(
        classifier.cross_predict(planted), "name", "label", "prediction"
    )
    assert len(names) == len(set(names)) == 300
    assert np.mean(labels == predictions) > 0.95


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (queries.forest_classify, 0.8),
        (queries.boosted_classify, 0.75),
        (queries.tract_forest_classify, 0.65),
    ],
)
def test_holdout_predictions_reach_minimum_auc(spark, medium_dir, query, least):
    scored = query(spark, medium_dir)
    names, labels, probabilities, predictions = collect_arrays(
        scored, "name", "label", "probability", "prediction"
    )
    expected = run_sql(
        f"FROM ({HOLDOUT_SPLIT}) WHERE split = 'test' ORDER BY name", medium_dir
    )
    assert list(names) == expected["name"].to_pylist()
    assert list(labels) == expected["label"].to_pylist()
    assert pairwise_auc(labels, probabilities) >= least
    assert np.array_equal(predictions, probabilities > 0.5)


def test_probabilities_are_deterministic_across_runs(spark, awkward_dir):
    classified = queries.forest_classify(spark, awkward_dir).drop("prediction")
    assert rows(queries.forest_probability(spark, awkward_dir)) == rows(classified)


def test_all_holdout_tracts_are_scored_including_duplicates(spark, awkward_dir):
    scored = queries.tract_forest_classify(spark, awkward_dir).select(
        "name", "label", "n_rows"
    )
    row_counts_sql = f"""SELECT name, label, n_rows FROM ({HOLDOUT_SPLIT})
        JOIN ({GROUP_SUM}) ON state = name WHERE split = 'test'"""
    assert_matches_sql(scored, row_counts_sql, awkward_dir)


def test_top_features_overlap_with_most_correlated_features(spark, medium_dir):
    top_features = rows(queries.top_importances(spark, medium_dir), "rank", "feature")
    most_correlated = run_sql(STRONGEST_PREDICTORS, medium_dir)["feature"].to_pylist()
    assert [rank for rank, _ in top_features] == list(range(1, 11))
    assert sum(feature in most_correlated for _, feature in top_features[:5]) >= 2


def test_every_unrated_state_is_scored(spark, awkward_dir):
    unrated_sql = (
        f"FROM ({JOIN_LOSS_REPORT}) WHERE in_tracts AND in_profile ORDER BY name"
    )
    expected = run_sql(unrated_sql, awkward_dir).select(["name", "pop2010"]).to_pydict()
    scored = rows(queries.score_unrated_states(spark, awkward_dir))
    assert [row[:2] for row in scored] == list(zip(*expected.values())) != []
    assert all(
        prediction == (0.5 < probability <= 1) for *_, probability, prediction in scored
    )


def reference_tree_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, rng
) -> np.ndarray:
    """Fit a tree with exact Gini splits and return the class-1 probability of each ``test`` row."""
    best = (np.inf, 0, 0.0)
    if len(test) and 0 < labels.mean() < 1:
        sizes = np.arange(1, len(labels))
        for feature in rng.permutation(train.shape[1])[: round(train.shape[1] ** 0.5)]:
            order = np.argsort(train[:, feature])
            values = train[order, feature]
            positives = np.cumsum(labels[order])[:-1]
            impurity = (
                -(positives**2) / sizes - (labels.sum() - positives) ** 2 / sizes[::-1]
            )
            impurity[values[1:] == values[:-1]] = np.inf
            best = min(best, (impurity.min(), feature, values[impurity.argmin()]))
    probabilities, (impurity, feature, threshold) = (
        np.full(len(test), labels.mean()),
        best,
    )
    for is_left in (True, False) if np.isfinite(impurity) else ():
        train_mask, test_mask = (
            (x[:, feature] <= threshold) == is_left for x in (train, test)
        )
        probabilities[test_mask] = reference_tree_probabilities(
            train[train_mask], labels[train_mask], test[test_mask], rng
        )
    return probabilities


def test_unrated_state_scores_match_reference_forest(spark, medium_dir):
    sources = preparation.Sources.read(spark, medium_dir)
    rollup = preparation.state_rollup(sources.tracts)
    profile = preparation.clean_profile(sources.profile)
    examples = preparation.rate_free_examples(rollup, profile, sources.rates)
    states = preparation.unrated(rollup, sources.rates).join(profile, "name")
    (test,) = collect_arrays(
        assemble(states, "name", feature_names(examples)), "features"
    )
    (train, labels), rng = collect_arrays(
        examples, "features", "label"
    ), np.random.default_rng(0)
    samples = rng.integers(len(labels), size=(100, len(labels)))
    expected = np.mean(
        [reference_tree_probabilities(train[s], labels[s], test, rng) for s in samples],
        0,
    )
    (actual,) = collect_arrays(
        queries.score_unrated_states(spark, medium_dir), "probability"
    )
    assert (
        np.abs(actual - expected).mean()
        <= 0.1
        < np.abs(expected - np.median(expected)).mean()
    )
