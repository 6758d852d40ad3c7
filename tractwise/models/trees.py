"""Random forests stored as tables, and gradient-boosted trees trained with MLlib."""

import itertools
import math
import threading
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.schema import columns_except, quoted
from tractwise.models.base import (
    Classifier,
    checkpoint_training_data,
    num_training_partitions,
    with_prediction,
)
from tractwise.models.forest import (
    ForestGrove,
    Growth,
    compute_bin_edges,
    build_binned_blocks,
)
from tractwise.operators.features import feature_names, keep_features
from tractwise.operators.ranking import rank_report
from tractwise.operators.splits import SEED, sample_by_hash_threshold
from tractwise.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    new_scratch_path,
)
from tractwise.sources.tables import save_table

MAX_DEPTH = 30

# Limit how many sub-ensembles the driver holds at once while fitting with MLlib or saving.
# Those with more than RESIDENT_NODES nodes are spilled to shared storage.
_FIT_SEMAPHORE = threading.BoundedSemaphore(4)
RESIDENT_NODES = 100_000

# Each forest trains this many subforests in shared passes. A second forest uses the idle time
# between passes.
_MAX_CONCURRENT_SUBFORESTS = 4
_FOREST_FIT_SEMAPHORE = threading.BoundedSemaphore(2)

_ENSEMBLE_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestClassificationModel, GBTClassificationModel)
}

# Declaring both classes saves MLlib a pass, and keeps two probabilities if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest using Gini impurity, bootstrap samples and sqrt(n_features) per split.

    Trees are fully grown on all examples regardless of data size, in subforests of ``grove_trees``
    trees that are fitted and scored separately. For a quick experiment, set ``max_training_rows``
    to train on a seeded sample.
    """

    trees: int = 100
    max_depth: int = MAX_DEPTH
    max_bins: int = 32
    seed: int = SEED
    grove_trees: int = 25
    max_training_rows: int | None = None

    def fit(self, train: DataFrame) -> "TreeModel":
        features = feature_names(train)
        n_rows = train.count()
        if not n_rows:
            raise ValueError("There are no training examples")
        if n_rows > (self.max_training_rows or math.inf):
            train = sample_by_hash_threshold(
                train, self.max_training_rows, n_rows, self.seed
            )
            n_rows = self.max_training_rows
        edges = compute_bin_edges(train, n_rows, self.max_bins, self.seed)
        blocks = build_binned_blocks(train, edges)
        builder = Growth(edges, n_rows, self.max_depth, self.seed)
        n_subforests = math.ceil(self.trees / self.grove_trees)
        subforests = []
        tree_id_ranges = (
            range(idx, self.trees, n_subforests) for idx in range(n_subforests)
        )
        for batch in itertools.batched(tree_id_ranges, _MAX_CONCURRENT_SUBFORESTS):
            with _FOREST_FIT_SEMAPHORE:
                subforests += builder.groves(blocks, batch, RESIDENT_NODES)
        return TreeModel(subforests, features)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Shallow gradient-boosted trees trained with logistic loss."""

    trees: int = 30
    max_depth: int = 3
    learning_rate: float = 0.2
    seed: int = SEED

    def fit(self, train: DataFrame) -> "TreeModel":
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )
        estimator.setFeaturesCol("_vector").setProbabilityCol("_shares")
        estimator.setRawPredictionCol("_raw").setPredictionCol("_class")
        n_partitions = num_training_partitions(train.count())
        features = feature_names(train)
        prepared_df = checkpoint_training_data(
            train.select("name", "label", "features"), n_partitions
        ).select(
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector("features").alias("_vector"),
        )
        return TreeModel([Grove.grow(estimator, prepared_df)], features)


@dataclass(frozen=True)
class Grove:
    """An MLlib tree ensemble of class ``kind``, held in memory (``resident``) or saved at ``path``.

    ``importances`` are summed over its trees.
    """

    edges: ClassVar[None] = None

    kind: str
    trees: int
    nodes: int
    importances: list[float]
    path: str | None = None
    resident: RandomForestClassificationModel | GBTClassificationModel | None = None

    @classmethod
    def grow(cls, estimator: Estimator, df: DataFrame) -> "Grove":
        """Fit a model and spill it to scratch storage if it exceeds ``RESIDENT_NODES`` nodes."""
        with _FIT_SEMAPHORE:
            model = estimator.fit(df)
            n_split_trees = sum(tree.depth > 0 for tree in model.trees)
            importances = (model.featureImportances.toArray() * n_split_trees).tolist()
            ensemble = cls(
                type(model).__name__,
                model.getNumTrees,
                model.totalNumNodes,
                importances,
            )
            if ensemble.nodes <= RESIDENT_NODES:
                return replace(ensemble, resident=model)
            model.save(path := new_scratch_path(df.sparkSession))
            return replace(ensemble, path=path)

    def model(self) -> RandomForestClassificationModel | GBTClassificationModel:
        """Return the in-memory model if there is one, otherwise reload it on every call."""
        return self.resident or _ENSEMBLE_MODEL_TYPES[self.kind].load(self.path)

    def save(self, path: str) -> None:
        """Write the model in MLlib's format."""
        self.model().write().overwrite().save(path)

    def add_votes(self, df: DataFrame) -> DataFrame:
        """Add the class-1 probability for ``features``, weighted by tree count, to ``_votes``."""
        model = self.model()
        votes = (
            F.col("_votes") + vector_to_array(model.getProbabilityCol())[1] * self.trees
        )
        scored_df = model.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        scored_df = scored_df.withColumn("_votes", votes).select(
            *map(quoted, df.columns)
        )
        # Checkpointing drops the plan's reference to the model, freeing memory for the next one.
        return scored_df if self.resident else materialize(scored_df)


@dataclass(frozen=True)
class TreeModel:
    """Fitted sub-ensembles of trees and the ordered feature names they expect."""

    groves: list[Grove | ForestGrove]
    features: list[str]

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``. Features are matched by name."""
        features_df = keep_features(examples, self.features)
        scored_df = features_df.withColumn("_votes", F.lit(0.0))
        ensembles = self.groves
        if any(
            ensemble.kind == ForestGrove.kind and not ensemble.resident
            for ensemble in ensembles
        ):
            ensembles = [ForestGrove.together(ensembles)]
        for ensemble in ensembles:
            scored_df = ensemble.add_votes(scored_df)
        probability = F.col("_votes") / sum(ensemble.trees for ensemble in self.groves)
        passthrough_cols = map(quoted, columns_except(features_df, "features"))
        return with_prediction(
            scored_df.select(*passthrough_cols, probability.alias("probability"))
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` with its ``feature_no``, ``importance`` and ``rank``.

        Importance is the feature's fraction of a tree's impurity decrease, averaged over the
        trees with at least one split.
        """
        totals = np.sum([ensemble.importances for ensemble in self.groves], axis=0)
        normalized = totals / (totals.sum() or 1)
        rows = [
            (name, idx + 1, normalized[idx]) for idx, name in enumerate(self.features)
        ]
        importances_df = create_literal_df(
            spark, rows, "feature string, feature_no int, importance double"
        )
        return rank_report(importances_df, [F.desc("importance"), "feature"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the ordered feature list, overwriting any existing model."""

        def save_ensemble(idx: int) -> None:
            with _FIT_SEMAPHORE:
                self.groves[idx].save(f"{path}/grove-{idx}")

        run_concurrently(
            spark, *(partial(save_ensemble, idx) for idx in range(len(self.groves)))
        )
        metadata = [
            (e.kind, e.trees, e.nodes, e.importances, e.edges) for e in self.groves
        ]
        schema = """features array<string>, groves array<struct<kind: string, trees: int,
            nodes: bigint, importances: array<double>, edges: array<array<double>>>>"""
        save_table(
            create_literal_df(spark, [(self.features, metadata)], schema),
            f"{path}/contents",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by ``save``. Large sub-ensembles are read lazily when scoring."""
        manifest = spark.read.parquet(f"{path}/contents").first()

        def load_ensemble(
            idx: int, kind: str, edges=None, **stats
        ) -> Grove | ForestGrove:
            ensemble_path = f"{path}/grove-{idx}"
            if kind != ForestGrove.kind:
                return Grove(kind, **stats, path=ensemble_path)
            parts_df = spark.read.parquet(ensemble_path)
            return ForestGrove.load(parts_df, RESIDENT_NODES, **stats, edges=edges)

        loaders = [
            partial(load_ensemble, idx, **row.asDict())
            for idx, row in enumerate(manifest.groves)
        ]
        return cls(run_concurrently(spark, *loaders), manifest.features)
