"""Hyperparameters for all models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSettings:
    seed: int = 42
    smote_neighbours: int = 5
    # Inverse L2 regularisation strength: the weight of the summed log loss relative to half the
    # sum of squared coefficients.
    logistic_loss_weight: float = 0.1
    logistic_max_iterations: int = 2000
    forest_trees: int = 300
    forest_max_depth: int = 25
    forest_min_leaf_rows: int = 2
    boosting_trees: int = 200
    boosting_row_share: float = 0.8
    weighted_boosting_trees: int = 300
    boosting_max_depth: int = 6
    learning_rate: float = 0.05
    isolation_trees: int = 200
    isolation_sample_rows: int = 256
    # Ignored for small datasets: MLlib fits their forests and has no equivalent parameter.
    forest_min_split_rows: int = 5


DEFAULT_SETTINGS = ModelSettings()
