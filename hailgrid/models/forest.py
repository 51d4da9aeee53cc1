"""Training, scoring and persistence for the random forest demand model."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from hailgrid.models import features
from hailgrid.models.binned_rows import N_BINS, BinnedRows
from hailgrid.models.features import FEATURES, MAX_CATEGORIES
from hailgrid.models.tree_export import to_mllib_model
from hailgrid.models.trees import Trees
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import get_shuffle_partitions
from hailgrid.runtime.snapshots import checkpoint, create_snapshot
from hailgrid.sources.files import SharedPath

Target = Literal["rank", "count"]

# Every task sends statistics for every active tree node, so tiny tasks aren't worth the overhead.
_ROWS_PER_TASK = 5_000

# Maximum number of training rows for which per-row, per-tree bootstrap counts are cached.
CACHED_ROWS_CONF_KEY = "spark.hailgrid.cachedForestRows"
DEFAULT_CACHED_ROWS = 200_000


@dataclass(frozen=True)
class ForestSettings:
    """Prediction target and hyperparameters of a forest.

    Attributes:
        target: ``rank`` predicts the frequency rank of ``p_cnt`` within its year, so errors are
            measured in ranks. ``count`` predicts ``p_cnt`` itself; use it for real forecasts.
        max_categories: features with at most this many distinct training values are categorical.
        seed: training is deterministic for a given seed, dataset and shuffle partition count,
            regardless of row order.
        true_dates: read ``tf`` as hours since the Unix epoch and flag holidays by calendar date.
    """

    target: Target = "rank"
    n_trees: int = 200
    max_depth: int = 5
    max_categories: int = MAX_CATEGORIES
    seed: int = 42
    true_dates: bool = False

    def __post_init__(self) -> None:
        if self.target not in ("rank", "count"):
            raise ValueError(f"target must be 'rank' or 'count', not {self.target!r}")


RANK_FOREST = ForestSettings("rank")
COUNT_FOREST = ForestSettings("count")


def with_labels(df: DataFrame, target: Target) -> DataFrame:
    """Add the ``label`` column for the given prediction target."""
    if target == "rank":
        return features.with_rank_labels(df)
    return df.withColumn("label", col("p_cnt").cast("double"))


def _expand_and_repartition(distinct_df: DataFrame, n_rows: int) -> DataFrame:
    """Expand each distinct row into ``copies`` rows, partitioned deterministically by value.

    Bootstrap sampling depends on row position, so this makes training reproducible for a seed.
    Rows are salted before expansion to spread heavily duplicated ones across partitions.
    """
    n_tasks = min(
        math.ceil(n_rows / _ROWS_PER_TASK),
        get_shuffle_partitions(distinct_df.sparkSession),
    )
    columns = distinct_df.drop("copies").columns
    salted_df = distinct_df.withColumn(
        "share", expr(f"explode(sequence(1, least(copies, {n_tasks})))")
    )
    partitioned_df = salted_df.repartition(
        n_tasks, *columns, "share"
    ).sortWithinPartitions(*columns)
    copy_no = explode(sequence("share", "copies", lit(n_tasks)))
    return partitioned_df.withColumn("copy_no", copy_no).select(*columns)


def _fit_feature_pipeline(df: DataFrame, settings: ForestSettings) -> PipelineModel:
    indexer = features.build_category_indexer(settings.max_categories)
    return Pipeline(stages=[features.build_assembler(), indexer]).fit(df)


def _shift_labels(df: DataFrame, min_label: float) -> DataFrame:
    return df.withColumn("label", col("label") - min_label)


@dataclass(frozen=True)
class _BinnedForest:
    """Trees trained on binned rows, with their fitted feature pipeline."""

    settings: ForestSettings
    indexing: PipelineModel
    trees: Trees

    def includes(self, other: ForestSettings) -> bool:
        resized = replace(
            self.settings, n_trees=other.n_trees, max_depth=other.max_depth
        )
        return resized == other and self.trees.includes(other.n_trees, other.max_depth)


@dataclass(frozen=True)
class TrainingSet:
    """The full training data, materialized once for reuse across training passes.

    Attributes:
        rows: the six features and the ``label``.
        ranks: the mapping from label to ``p_cnt``, or ``None`` if labels are counts.
        distinct: the deduplicated rows, with their counts in ``copies``.
        binned: materialized instead of ``rows`` when there are too many to cache, with the
            minimum label subtracted from each label.
        grown: the forest that :meth:`grown_for` trained on the binned rows.
    """

    rows: DataFrame
    ranks: DataFrame | None
    n_rows: int
    least_label: float
    mean_label: float
    distinct: DataFrame
    binned: BinnedRows | None
    grown: _BinnedForest | None = None

    @classmethod
    def of(cls, df: DataFrame, target: Target) -> TrainingSet:
        """Build a training set from the output of :func:`features.prepare_features`."""
        ranks = create_snapshot(features.label_ranks(df)) if target == "rank" else None
        labelled_df = (
            features.with_rank_labels(df, ranks) if ranks else with_labels(df, target)
        )
        row_counts = create_snapshot(
            labelled_df.groupBy(*FEATURES, "label").agg(count("*").alias("copies")),
            copies=F.sum("copies"),
            least=F.min("label"),
            total=F.sum(col("label") * col("copies")),
        )
        if not (n_rows := row_counts.totals["copies"]):
            raise ValueError("there are no complete demand rows to train on")
        expanded_df = _expand_and_repartition(row_counts.rows, n_rows)
        min_label = row_counts.totals["least"]
        max_cached_rows = df.sparkSession.conf.get(
            CACHED_ROWS_CONF_KEY, str(DEFAULT_CACHED_ROWS)
        )
        should_cache = n_rows <= int(max_cached_rows)
        return cls(
            rows=checkpoint(expanded_df) if should_cache else expanded_df,
            ranks=ranks.rows if ranks else None,
            n_rows=n_rows,
            least_label=min_label,
            mean_label=row_counts.totals["total"] / n_rows,
            distinct=row_counts.rows,
            binned=(
                None
                if should_cache
                else BinnedRows.of(_shift_labels(row_counts.rows, min_label), n_rows)
            ),
        )

    def grown_for(self, settings: ForestSettings) -> TrainingSet:
        """Train a forest on the binned rows, if any, so smaller forests need no extra data pass."""
        forest_size = settings.n_trees, settings.max_depth
        if self.grown and self.grown.includes(settings):
            return self
        if not (
            self.binned
            and Trees.can_grow(*forest_size)
            and settings.max_categories < N_BINS
        ):
            return replace(self, grown=None)
        feature_pipeline = _fit_feature_pipeline(self.distinct, settings)
        categorical_features = list(feature_pipeline.stages[-1].categoryMaps)
        trees = Trees.grow(
            self.binned, *forest_size, settings.seed, categorical_features
        )
        return replace(self, grown=_BinnedForest(settings, feature_pipeline, trees))


@dataclass(frozen=True)
class DemandForest:
    """A trained forest together with its category and label mappings.

    Trees are trained on each label's offset from ``least_label``. On a tiny dataset, a tree with an
    empty bootstrap sample predicts an offset of 0, which still maps to an observed label.
    """

    settings: ForestSettings
    pipeline: PipelineModel
    n_train: int
    least_label: float
    ranks: DataFrame | None

    @classmethod
    def fit(
        cls, dataset: DataFrame | TrainingSet, settings: ForestSettings = RANK_FOREST
    ) -> DemandForest:
        """Train on :func:`features.prepare_features` output or a training set for this target."""
        training = (
            dataset
            if isinstance(dataset, TrainingSet)
            else TrainingSet.of(dataset, settings.target)
        )
        binned_forest = training.grown_for(settings).grown
        feature_pipeline = (
            binned_forest.indexing
            if binned_forest
            else _fit_feature_pipeline(training.distinct, settings)
        )
        indexer = feature_pipeline.stages[-1]
        regressor = RandomForestRegressor(
            featuresCol=indexer.getOutputCol(),
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
        )
        if binned_forest:
            spark = training.rows.sparkSession
            thresholds = training.binned.thresholds
            trees = binned_forest.trees.cut_back(settings.n_trees, settings.max_depth)
            model = to_mllib_model(
                spark, trees, regressor, thresholds, indexer.categoryMaps
            )
        else:
            model = regressor.fit(
                feature_pipeline.transform(
                    _shift_labels(training.rows, training.least_label)
                )
            )
        pipeline = PipelineModel([*feature_pipeline.stages, model])
        return cls(
            settings, pipeline, training.n_rows, training.least_label, training.ranks
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DemandForest:
        """Load a forest written by :meth:`save`."""
        path = SharedPath(spark, model_dir)
        metadata = (path / "forest.json").read_json()
        settings = ForestSettings(**metadata["settings"])
        return cls(
            settings,
            PipelineModel.load((path / "pipeline").uri),
            metadata["n_train"],
            metadata["least_label"],
            (
                spark.read.parquet((path / "label_ranks").uri)
                if settings.target == "rank"
                else None
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the forest to a new directory, which is published only once the write completes."""
        with SharedPath(spark, model_dir).publishing() as staging_dir:
            self.pipeline.save((staging_dir / "pipeline").uri)
            if self.ranks is not None:
                self.ranks.write.parquet((staging_dir / "label_ranks").uri)
            (staging_dir / "forest.json").write_json(self.summary())

    @property
    def _forest(self) -> RandomForestRegressionModel:
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that has the feature columns, without a shuffle."""
        prediction = (col("prediction") + self.least_label).alias("prediction")
        return self.pipeline.transform(df).select(*df.columns, prediction)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance: its share of the forest's variance reduction."""
        importances = self._forest.featureImportances.toArray().tolist()
        rows = [
            (name, index, importances[index]) for index, name in enumerate(FEATURES)
        ]
        return create_small_df(
            spark, rows, "feature string, feature_no int, importance double"
        )

    def trees(self, spark: SparkSession) -> DataFrame:
        """Return the depth and node count of each tree."""
        rows = [
            (index, tree.depth, tree.numNodes)
            for index, tree in enumerate(self._forest.trees)
        ]
        return create_small_df(spark, rows, "tree_no int, depth int, n_nodes int")

    def summary(self) -> dict[str, Any]:
        """Return the forest's settings and size."""
        return {
            "settings": asdict(self.settings),
            "features": list(FEATURES),
            "n_train": self.n_train,
            "least_label": self.least_label,
            "n_trees": self._forest.getNumTrees,
            "n_features": self._forest.numFeatures,
            "n_nodes": self._forest.totalNumNodes,
        }
