"""Logistic regression using Newton's method, which needs few passes regardless of feature scale.

Each pass aggregates the loss, gradient and Hessian over all rows. Only these aggregates, whose
size depends on the number of features, are collected to the driver.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.ml.blocks import to_block_rdd, summed
from payweir.ml.settings import ModelSettings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop when a step's predicted relative decrease in the objective falls below this tolerance.
CONVERGENCE_TOLERANCE = 1e-11


class LogisticModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Appends ``probability``, the vector of class probabilities."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the intercept and the coefficients",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.terms)[0]

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.terms)[1:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = zip(self.getOrDefault(self.terms), ["1", *self.getInputCols()])
        margin = F.expr(" + ".join(f"({coef!r}D) * {name}" for coef, name in terms))
        probabilities = F.array(1 / (1 + F.exp(margin)), 1 / (1 + F.exp(-margin)))
        return dataset.withColumn("probability", array_to_vector(probabilities))


def fit_logistic_newton(
    train_df: DataFrame,
    weight: Column,
    settings: ModelSettings,
    features: Sequence[str],
) -> LogisticModel:
    """Minimise weighted log loss plus an L2 penalty of half the sum of squared coefficients."""
    loss_weight = (weight * settings.logistic_loss_weight).alias("_weight")
    blocks = to_block_rdd(
        train_df.select("isfraud", loss_weight, *features), _build_signed_design_matrix
    ).cache()
    penalty_mask = np.array([0.0] + [1.0] * len(features))

    def objective(terms: np.ndarray) -> tuple:
        partial_sums = blocks.map(partial(_compute_loss_gradient_hessian, terms))
        penalty = (
            terms**2 @ penalty_mask / 2,
            terms * penalty_mask,
            np.diag(penalty_mask),
        )
        return _sum_partials(summed(partial_sums, _sum_partials), penalty)

    try:
        terms = _minimum(
            objective, np.zeros(len(penalty_mask)), settings.logistic_max_iterations
        )
    finally:
        blocks.unpersist()
    return LogisticModel(inputCols=list(features), terms=terms.tolist())


def _minimum(objective: Callable, point: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise ``objective`` using Newton's method with a backtracking (Armijo) line search."""
    loss, gradient, hessian = objective(point)
    for _ in range(iterations):
        scale = np.sqrt(hessian.diagonal())
        step = (
            -np.linalg.lstsq(hessian / scale / scale[:, None], gradient / scale)[0]
            / scale
        )
        while (predicted_decrease := -gradient @ step) > CONVERGENCE_TOLERANCE * loss:
            trial = objective(point + step)
            if trial[0] <= loss - 1e-4 * predicted_decrease:
                break
            step = step / 2
        else:
            break
        point, (loss, gradient, hessian) = point + step, trial
    return point


def _build_signed_design_matrix(
    labels: np.ndarray, weights: np.ndarray, *columns: np.ndarray
) -> tuple:
    """Return the design matrix (with intercept, negated for legitimate rows) and row weights."""
    design_matrix = np.array([np.ones(len(labels)), *columns])
    if not np.isfinite(design_matrix).all():
        raise ValueError("A logistic model's features must be finite.")
    return design_matrix * (2 * labels - 1), weights


def _compute_loss_gradient_hessian(terms: np.ndarray, block: tuple) -> tuple:
    design_matrix, weights = block
    margins = terms @ design_matrix
    losses = np.logaddexp(0, -margins)
    errors = weights * np.exp(-margins - losses)
    hessian_factor = design_matrix * np.sqrt(errors * np.exp(-losses))
    return (
        weights @ losses,
        -(design_matrix @ errors),
        hessian_factor @ hessian_factor.T,
    )


def _sum_partials(first: tuple, second: tuple) -> tuple:
    return tuple(a + b for a, b in zip(first, second))
