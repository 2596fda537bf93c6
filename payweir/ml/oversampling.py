"""SMOTE: balance the classes with synthetic minority rows (Chawla et al., JAIR 2002)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits, random_fraction
from payweir.ml.dataset import ClassCounts
from payweir.operators.features import MODEL_FEATURES
from payweir.primitives.joins import lookup
from payweir.primitives.neighbours import find_nearest_neighbours
from payweir.primitives.ordered import with_row_index
from payweir.workspace import materialize

COPIES_PER_LOT = 1000
SYNTHETIC_ROWS_PER_TASK = 500_000


def smote(
    train_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    num_neighbours: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return the training rows plus enough synthetic minority rows to balance the classes.

    Each synthetic row is interpolated at fraction ``gap`` between its parent ``txn_id`` and
    ``neighbour_id``, one of the parent's nearest neighbours in the same class. ``copy_no`` numbers
    a parent's synthetic rows from 1, and is 0 for the original. Oversampling is skipped if the
    minority class has fewer than two rows.
    """
    counts = ClassCounts.of(train_df)
    minority_size = min(counts)
    num_synthetic = max(counts) - min(counts)
    original_df = train_df.selectExpr(
        "txn_id",
        "0L AS copy_no",
        "bigint(null) AS neighbour_id",
        "double(null) AS gap",
        "isfraud",
        *features,
    )
    if minority_size < 2 or num_synthetic == 0:
        return original_df

    minority_label = int(counts.frauds < counts.legits)
    minority_df = materialize(
        train_df.where(F.col("isfraud") == minority_label).selectExpr(
            "txn_id AS id", f"array({', '.join(features)}) AS x"
        )
    )
    k = min(num_neighbours, minority_size - 1)
    parents_df = minority_df.join(_get_neighbour_vectors(minority_df, k), "id").join(
        _sample_parent_counts(minority_df, minority_size, num_synthetic, seed), "id"
    )
    neighbour_index = F.pmod(
        random_bits(f"{seed}:neighbour", "id", "copy_no"), F.lit(k)
    ).cast("int")
    synthetic_df = (
        _explode_parent_rows(parents_df, num_synthetic)
        .withColumn("chosen", F.get("options", neighbour_index))
        .withColumn("gap", random_fraction(f"{seed}:gap", "id", "copy_no"))
        .selectExpr(
            "id AS txn_id",
            "copy_no",
            "chosen.neighbour AS neighbour_id",
            "gap",
            f"{minority_label} AS isfraud",
            *(
                f"x[{i}] + gap * (chosen.y[{i}] - x[{i}]) AS {f}"
                for i, f in enumerate(features)
            ),
        )
    )
    return original_df.unionByName(synthetic_df)


def _get_neighbour_vectors(minority_df: DataFrame, k: int) -> DataFrame:
    """Look up each row's ``k`` neighbours and their vectors, to avoid shuffling synthetic rows."""
    pairs_df = materialize(find_nearest_neighbours(minority_df, k))
    return (
        lookup(
            pairs_df, minority_df.toDF("neighbour", "y"), ["neighbour"], spread_by="id"
        )
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(neighbour, y))) AS options"))
    )


def _sample_parent_counts(
    minority_df: DataFrame, size: int, num_synthetic: int, seed: int
) -> DataFrame:
    """Sample a parent uniformly for each synthetic row and return the count per parent."""
    parent_index = F.pmod(random_bits(f"{seed}:parent", "id"), F.lit(size))
    counts_df = (
        minority_df.sparkSession.range(num_synthetic)
        .groupBy(parent_index.alias("position"))
        .count()
    )
    indexed_df = with_row_index(minority_df.select("id"), [], ["id"], "position")
    return indexed_df.join(counts_df, "position").selectExpr("id", "count AS copies")


def _explode_parent_rows(parents: DataFrame, total: int) -> DataFrame:
    """Explode parents in repartitioned chunks to preserve parallelism for a very rare class."""
    parallelism = parents.sparkSession.sparkContext.defaultParallelism
    chunk_end_expr = f"least(lot + {COPIES_PER_LOT - 1}, copies)"
    return (
        parents.withColumn(
            "lot", F.expr(f"explode(sequence(1, copies, {COPIES_PER_LOT}))")
        )
        .repartition(
            max(parallelism, math.ceil(total / SYNTHETIC_ROWS_PER_TASK)), "id", "lot"
        )
        .withColumn("copy_no", F.expr(f"explode(sequence(lot, {chunk_end_expr}))"))
    )
