"""Training data preparation: time-based train/test split, model matrix and class balance."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.operators.features import MODEL_FEATURES
from payweir.primitives.ordered import with_row_index
from payweir.primitives.quantiles import compute_order_statistics

TRAIN_FRACTION = Fraction(4, 5)
MAX_CONTAMINATION = 0.1

# Sentinel larger than any step or timestamp, so that nulls sort last.
_NO_STEP = 2**62


class ClassCounts(NamedTuple):
    frauds: int
    legits: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassCounts":
        return cls(
            *labelled_df.selectExpr(
                "count_if(isfraud = 1)", "count_if(isfraud = 0)"
            ).first()
        )

    @property
    def rows(self) -> int:
        return self.frauds + self.legits

    @property
    def positive_weight(self) -> float:
        """The ratio of legitimate to fraudulent payments."""
        return self.legits / max(self.frauds, 1)

    @property
    def contamination(self) -> float:
        """The fraction of payments to flag as anomalies: twice the fraud rate, up to a cap."""
        return min(2 * self.frauds / max(self.rows, 1), MAX_CONTAMINATION)

    def balancing_weight(self) -> Column:
        """Return row weights that balance the two classes and sum to the row count."""
        class_size = F.when(F.col("isfraud") == 1, self.frauds).otherwise(self.legits)
        return self.rows / (2.0 * class_size)


def time_split(
    payments_df: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    time: Column | str = "step",
    id_column: str = "txn_id",
) -> Column:
    """Return a column that is 'train' for exactly the earliest ``train_fraction``, else 'test'.

    ``time`` must be an integer, and ``id_column`` breaks ties. Only the cutoff is computed, so the
    split does not sort or shuffle the rows.
    """
    step = F.coalesce(time, F.lit(_NO_STEP))
    txn_id = F.col(id_column)

    def get_first_test_rank(total: Column) -> Column:
        operands = total * train_fraction.numerator, F.lit(train_fraction.denominator)
        return F.array(F.call_function("div", *operands))

    cutoff_stats = compute_order_statistics(payments_df, [step], get_first_test_rank)
    if not cutoff_stats:
        return F.lit("train")
    (cutoff,) = cutoff_stats
    rank_in_step = math.floor(cutoff.total * train_fraction) - cutoff.first_rank
    (first_test_id,) = compute_order_statistics(
        payments_df.where(step == cutoff.value),
        [txn_id],
        lambda total: F.lit([rank_in_step]),
    )
    is_train = (step < cutoff.value) | (
        (step == cutoff.value) & (txn_id < first_test_id.value)
    )
    return F.when(is_train, "train").otherwise("test")


def feed_time_split(payments_df: DataFrame) -> Column:
    """Apply :func:`time_split` to payments from the live feed."""
    return time_split(payments_df, time=F.unix_micros("ts"), id_column="payment_id")


def model_input_exprs(features: Sequence[str] = MODEL_FEATURES) -> list[str]:
    """Return SQL expressions that cast each feature to double and replace nulls with 0."""
    return [f"coalesce(double({name}), 0) AS {name}" for name in features]


def model_matrix(features_df: DataFrame) -> DataFrame:
    """Select the transaction ID, ``split_name``, label and model features, in that order."""
    return features_df.selectExpr(
        "txn_id", "split_name", "isfraud", *model_input_exprs()
    )


def summarise_splits(labelled_df: DataFrame) -> DataFrame:
    """Summarise class balance and weights for the train, test, full and oversampled datasets."""
    counts_df = labelled_df.selectExpr(
        *(
            f"count_if(split_name = '{split}' AND isfraud = {label}) AS {split}_{class_name}"
            for split in ("train", "test")
            for class_name, label in (("frauds", 1), ("legits", 0))
        )
    )
    # Oversampling requires at least two rows in the minority class.
    oversampled_count_sql = "if(least(train_frauds, train_legits) < 2, {}, greatest(train_frauds, train_legits))"
    return counts_df.selectExpr(f"""stack(4,
            'train', train_frauds, train_legits,
            'test', test_frauds, test_legits,
            'all', train_frauds + test_frauds, train_legits + test_legits,
            'balanced', {oversampled_count_sql.format("train_frauds")}, {oversampled_count_sql.format("train_legits")}
        ) AS (split_name, fraud_count, legit_count)""").selectExpr(
        "split_name",
        "fraud_count + legit_count AS row_count",
        "fraud_count",
        "legit_count",
        "try_divide(100 * fraud_count, row_count) AS fraud_pct",
        "try_divide(row_count, 2 * fraud_count) AS fraud_weight",
        "try_divide(row_count, 2 * legit_count) AS legit_weight",
        "legit_count / greatest(fraud_count, 1) AS positive_weight",
        f"""CASE WHEN split_name = 'all' AND row_count > 0
                 THEN least(2 * fraud_count / row_count, {MAX_CONTAMINATION})
            END AS contamination""",
    )


def with_stratified_folds(
    labelled_df: DataFrame, num_folds: int, seed: int
) -> DataFrame:
    """Randomly order the rows within each class and assign a zero-based ``fold_no`` round-robin."""
    random_order = [random_bits(seed, "txn_id")]
    indexed_df = with_row_index(
        labelled_df.select("txn_id", "isfraud"), ["isfraud"], random_order, "position"
    )
    folds_df = indexed_df.selectExpr(
        "txn_id", f"int(position % {num_folds}) AS fold_no"
    )
    return labelled_df.join(folds_df, "txn_id")
