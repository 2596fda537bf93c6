"""Temperature-based sampling of corpus sources within a token budget.

A source's weight is its token share raised to an exponent between 1 (proportional) and 0
(uniform). Its documents are hashed into blocks, the blocks are permuted for each epoch, and they
are consumed in that order until the source's quota is reached. Only the small block table needs
a full sort. Everything runs as Spark SQL.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.llm.rows import text_or_empty
from payweir.primitives.joins import lookup
from payweir.primitives.ordered import with_running_aggregates
from payweir.workspace import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
BISECTION_STEPS_PER_PASS = 7
BISECTION_PASSES = 3

_BLOCK_KEY_COLUMNS = ["source_key", "block"]


class MixTarget(NamedTuple):
    """Target settings for the source mixture.

    ``entropy``: minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs``: maximum number of passes over a source. Takes precedence over ``entropy``.
    ``budget``: mixture size as a multiple of the corpus token count, at most ``max_epochs``.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 18
    seed: int = 42


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per document use, adding ``n_tokens``, ``weight``, ``epoch``, ``position``.

    ``tokens`` is the token count expression and defaults to the word count. ``weight`` is the
    source's weight. ``position`` runs from 0 to 1 through each source's quota, so sorting by it
    interleaves the sources block by block. A quota is never exceeded, and any shortfall is less
    than one document.

    Null is treated as its own source. Documents without tokens, such as those with null or empty
    text, are dropped. Rows with the same id, text and source are sampled as a single document.
    Long texts are never truncated. Sources of equal size get equal weights and quotas. Other
    columns are preserved unless they share a name with one of the four added columns. Empty input
    produces empty output.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+")) if tokens is None else tokens
    )
    packed_rows = documents.select(
        F.struct("*").alias("row"),
        F.to_json(F.struct("source")).alias("source_key"),
        random_bits(target.seed, "doc_id", "text").alias("draw"),
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(packed_rows.drop("row")).where("n_tokens > 0")
    source_totals = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("total"))
    )
    quotas = materialize(compute_source_quotas(source_totals, target))

    def assign_blocks(df: DataFrame) -> DataFrame:
        n_blocks = F.ceil(F.col("total") / target.block_tokens)
        with_quotas = lookup(
            df, quotas, ["source_key"], spread_by="draw", census=doc_sizes
        )
        return with_quotas.withColumn("block", F.pmod("draw", n_blocks))

    schedule = materialize(_schedule_blocks(assign_blocks(doc_sizes), target.seed))
    # Check the token count in the join condition so a separate filter does not recompute it.
    is_sampled = F.when(F.col("n_tokens") > 0, F.col("draw")) <= F.col("last_draw")
    output_row = F.col("row")
    for name in ("n_tokens", "weight", "epoch", "position"):
        output_row = output_row.withField(name, F.col(name))
    sampled = (
        assign_blocks(packed_rows).join(schedule, _BLOCK_KEY_COLUMNS).where(is_sampled)
    )
    return sampled.select(output_row.alias("row")).select("row.*")


def compute_source_quotas(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add each source's ``weight`` and token ``quota``, given its positive token ``total``."""
    if not 0 < target.budget <= target.max_epochs:
        raise ValueError("The budget must be positive and fit within max_epochs.")
    raw_weight = F.pow("total", bisect_exponent(source_totals, target))
    corpus_tokens, weight_sum = source_totals.agg(
        F.sum("total"), F.sum(raw_weight)
    ).first()
    weight = raw_weight / F.lit(weight_sum)
    quota = F.round(weight * F.lit(corpus_tokens) * target.budget).cast("bigint")
    return source_totals.withColumns({"weight": weight, "quota": quota})


def bisect_exponent(source_totals: DataFrame, target: MixTarget) -> float:
    """Find the largest exponent meeting the entropy target, raised if ``max_epochs`` requires it.

    Both entropy and repetition decrease as the exponent increases.
    """
    low, high, steps = 0.0, 1.0, 1 << BISECTION_STEPS_PER_PASS
    for _ in range(BISECTION_PASSES):
        trials = _evaluate_exponents(
            source_totals, [low + (high - low) * i / steps for i in range(steps + 1)]
        )
        exceeds_epochs = [
            trial.epochs * target.budget > target.max_epochs + 1e-9 for trial in trials
        ]
        meets_entropy = [
            trial.entropy >= target.entropy * math.log(trial.sources) - 1e-12
            for trial in trials
        ]
        too_high = [
            i
            for i in range(len(trials))
            if not exceeds_epochs[i] and not meets_entropy[i]
        ]
        if not too_high:
            return high
        upper_index = max(too_high[0], 1)
        low, high = trials[upper_index - 1].exponent, trials[upper_index].exponent
    return high if exceeds_epochs[upper_index - 1] else low


def _evaluate_exponents(source_totals: DataFrame, exponents: list[float]) -> list:
    """Return each exponent's weight entropy and the smallest source's epochs at a budget of 1."""
    raw_weight = F.pow("total", "exponent")
    weight_sum = F.sum(raw_weight)
    trials = (
        source_totals.select("total", F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.count("*").alias("sources"),
            (
                F.log(weight_sum) - F.sum(raw_weight * F.log(raw_weight)) / weight_sum
            ).alias("entropy"),
            (F.max(raw_weight / F.col("total")) * F.sum("total") / weight_sum).alias(
                "epochs"
            ),
        )
    )
    return sorted(trials.collect())


def _schedule_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per block use, with its ``epoch``, ``position`` and ``last_draw`` cutoff."""
    block_epochs = (
        doc_sizes.groupBy(*_BLOCK_KEY_COLUMNS, "total", "quota")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div total))"))
        )
    )
    sort_keys = ["epoch", random_bits(seed, "epoch", *_BLOCK_KEY_COLUMNS), "block"]
    schedule = materialize(
        with_running_aggregates(
            block_epochs, ["source_key"], sort_keys, sums={"spent": F.col("size")}
        )
        .where("spent < quota")
        .selectExpr(
            *_BLOCK_KEY_COLUMNS,
            "epoch",
            "spent / quota AS position",
            "quota - spent AS room",
            "size"
        )
    )
    schedule_columns = [*_BLOCK_KEY_COLUMNS, "epoch", "position"]
    full_blocks = schedule.where("size <= room").select(
        *schedule_columns, F.lit(2**63 - 1).alias("last_draw")
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("draw")
    )
    partial_blocks = (
        doc_sizes.join(schedule.where("size > room"), _BLOCK_KEY_COLUMNS)
        .groupBy(*schedule_columns, "room", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("fits", cumulative_tokens <= F.col("room"))
        .where("fits")
        .groupBy(*schedule_columns)
        .agg(F.max("draw").alias("last_draw"))
    )
    return full_blocks.unionByName(partial_blocks)
