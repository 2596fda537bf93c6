"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take few random splits to isolate."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.ml.bins import take_unchecked
from payweir.primitives.quantiles import compute_exact_quantiles
from payweir.primitives.sampling import sample_rows
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import materialize, get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees are complete binary trees in heap order: node i has children 2i + 1 and 2i + 2.
_TREE_SCHEMA = (
    "tree int, axes array<int>, cuts array<double>, path_lengths array<double>"
)


def expected_path_length(num_rows: int) -> float:
    """Return the mean depth at which random splits isolate one row out of ``num_rows``."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    max_depth = math.ceil(math.log2(len(sample)))
    split_features = np.zeros(2**max_depth - 1, dtype=np.int32)
    thresholds = np.zeros(2**max_depth - 1)
    path_lengths = np.zeros(2**max_depth)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        candidate_features = np.flatnonzero(maxs > mins)
        if depth == max_depth or not candidate_features.size:
            # Copy an early leaf's path length to all bottom-level slots below it, so traversal
            # needs no leaf check.
            num_slots = 2 ** (max_depth - depth)
            first_slot = (node + 1 - 2**depth) * num_slots
            path_lengths[first_slot : first_slot + num_slots] = (
                depth + expected_path_length(len(rows))
            )
            continue
        feature = split_features[node] = candidate_features[
            rng.integers(candidate_features.size)
        ]
        thresholds[node] = min(
            rng.uniform(mins[feature], maxs[feature]),
            np.nextafter(maxs[feature], -np.inf),
        )
        goes_right = rows[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, rows[~goes_right]),
            (2 * node + 2, depth + 1, rows[goes_right]),
        ]
    return {"axes": split_features, "cuts": thresholds, "path_lengths": path_lengths}


def _compute_mean_path_length(
    rows: np.ndarray, trees: list[dict[str, np.ndarray]]
) -> np.ndarray:
    flat_values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    total_lengths = np.zeros(len(rows))
    for tree in trees:
        split_features, thresholds = tree["axes"], tree["cuts"]
        # Track each row's position within the current level, which starts at node 2 ** depth - 1.
        positions = np.zeros(len(rows), dtype=np.intp)
        for level_start in (
            2**depth - 1 for depth in range(len(thresholds).bit_length())
        ):
            feature_values = take_unchecked(
                flat_values,
                row_offsets + take_unchecked(split_features[level_start:], positions),
            )
            goes_right = feature_values > take_unchecked(
                thresholds[level_start:], positions
            )
            positions += positions
            positions += goes_right
        total_lengths += take_unchecked(tree["path_lengths"], positions)
    return total_lengths / len(trees)


class _HasSampleRows(Params):
    sampleRows = Param(
        Params._dummy(), "sampleRows", "rows per tree", TypeConverters.toInt
    )


class IsolationForestModel(
    Model, HasInputCols, _HasSampleRows, DefaultParamsReadable, DefaultParamsWritable
):
    """Appends a ``decision`` score: lower is more anomalous, and negative marks an anomaly."""

    trees = Param(Params._dummy(), "trees", "the trees' axes, cuts and path lengths")
    offset = Param(
        Params._dummy(), "offset", "the score that maps to 0", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def tree_arrays(self) -> list[dict[str, np.ndarray]]:
        """Return each tree's ``axes``, ``cuts`` and ``path_lengths`` as arrays in heap order."""
        return [
            {field: np.array(values) for field, values in tree.items()}
            for tree in self.getOrDefault(self.trees)
        ]

    def node_count(self) -> int:
        return sum(2 * len(tree["cuts"]) + 1 for tree in self.getOrDefault(self.trees))

    def decision(self, mean_path_length: Column) -> Column:
        expected_length = (
            expected_path_length(self.getOrDefault(self.sampleRows)) or 1.0
        )
        return -F.pow(2.0, -mean_path_length / expected_length) - self.getOrDefault(
            self.offset
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.tree_arrays()

        @F.pandas_udf("double")
        def compute_path_length(features_pdf: pd.DataFrame) -> pd.Series:
            return pd.Series(
                _compute_mean_path_length(features_pdf.to_numpy(dtype=float), trees)
            )

        mean_path_length = compute_path_length(F.struct(*self.getInputCols()))
        return dataset.withColumn("decision", self.decision(mean_path_length))


class IsolationForest(
    Estimator,
    HasInputCols,
    HasSeed,
    _HasSampleRows,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits trees in parallel, then offsets scores so the ``contamination`` fraction is negative."""

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    idCols = Param(
        Params._dummy(), "idCols", "a unique key", TypeConverters.toListString
    )
    contamination = Param(
        Params._dummy(),
        "contamination",
        "the share of rows to flag",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(numTrees=200, sampleRows=256, contamination=0.1, seed=42)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        num_rows = dataset.count()
        if not num_rows:
            raise ValueError("An isolation forest needs at least one training row.")
        rows_per_tree = min(self.getOrDefault(self.sampleRows), num_rows)
        seed = self.getSeed()

        def fit_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(sample_pdf["tree"].iloc[0])
            tree = _grow_tree(
                np.stack(sample_pdf["x"]), np.random.default_rng([seed, 1, tree_id])
            )
            return pd.DataFrame([{"tree": tree_id, **tree}])

        samples_df = self._tree_samples(dataset, num_rows, rows_per_tree)
        fitted_trees = sorted(
            samples_df.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
        )
        model = IsolationForestModel(
            inputCols=self.getInputCols(),
            sampleRows=rows_per_tree,
            trees=[tree.asDict() for tree in fitted_trees],
            offset=0.0,
        )
        scores_df = materialize(model.transform(dataset).select("decision"))
        quantile_levels = [self.getOrDefault(self.contamination)]
        (offset,) = compute_exact_quantiles(scores_df, ["decision"], quantile_levels)[
            "decision"
        ]
        return model.copy({model.offset: offset})

    def _tree_samples(
        self, dataset: DataFrame, num_rows: int, rows_per_tree: int
    ) -> DataFrame:
        """Return an independent uniform sample of the dataset per tree, as ``(tree, x)`` rows.

        Row indices are drawn for each tree, then mapped to a shared sample with one row per
        distinct index. This is equivalent to direct sampling and avoids indexing or copying the
        dataset.
        """
        spark, seed = dataset.sparkSession, self.getSeed()
        rng = np.random.default_rng([seed, 0])
        tree_ids = range(self.getOrDefault(self.numTrees))
        sampled_indices = np.array(
            [rng.choice(num_rows, rows_per_tree, replace=False) for _ in tree_ids]
        )
        distinct_indices, positions = np.unique(sampled_indices, return_inverse=True)
        positions_by_tree = zip(
            tree_ids, positions.reshape(sampled_indices.shape).tolist()
        )
        assignments_df = create_local_dataframe(
            spark, positions_by_tree, "tree int, drawn array<bigint>"
        ).selectExpr("tree", "explode(drawn) AS position")

        vectors_df = dataset.select(
            random_bits(seed, *self.getOrDefault(self.idCols)).alias("id"),
            F.array(*self.getInputCols()).cast("array<double>").alias("x"),
        )
        # An unpartitioned window is safe: the sample has at most ``rows_per_tree`` rows per tree.
        position = F.row_number().over(Window.orderBy("id")) - 1
        sample_df = sample_rows(
            vectors_df, "id", len(distinct_indices), seed
        ).withColumn("position", position)
        return sample_df.join(assignments_df, "position").repartition(
            get_shuffle_partitions(spark), "tree"
        )


def with_anomaly_score(scored_df: DataFrame) -> DataFrame:
    """Add ``is_anomaly`` and ``anomaly_score`` (inverted ``decision``, min-max scaled to 0-1).

    The scaling is relative to the rows of ``scored_df``.
    """
    min_score, max_score = map(
        F.lit, scored_df.agg(F.min("decision"), F.max("decision")).first()
    )
    return scored_df.withColumns(
        {
            "anomaly_score": 1
            - (F.col("decision") - min_score) / (max_score - min_score + 1e-9),
            "is_anomaly": F.col("decision") < 0,
        }
    )
