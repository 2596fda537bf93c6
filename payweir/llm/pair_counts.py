"""Corpus-wide token pair counts, stored in dense vectors indexed by a minimal perfect hash.

Each pair is packed into one integer, with the first id in the high bits. Pairs are sharded by
that id. However frequent it is, its distinct pairs are bounded by the second vocabulary's size.
Tasks build a perfect hash of each shard's distinct pairs, scatter partial counts into dense
vectors, and sum the vectors by tree reduction. The final shards use 17 bytes per pair and are
memory-mapped. Their size is bounded by the product of the vocabulary sizes, for any corpus.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import single_row_table, run_starts
from payweir.llm.perfect_hash import PerfectHash
from payweir.llm.shards import memory_map_shards, publish_shards
from payweir.primitives.trees import tree_merge
from payweir.workspace import materialize

ID_BITS = 32
PAIRS_PER_SHARD = 1 << 18

_HASH_SHARD_SCHEMA = "shard int, levels array<bigint>, words array<bigint>, ranks array<bigint>, pairs array<bigint>"
_COUNT_SHARD_SCHEMA = (
    f"{_HASH_SHARD_SCHEMA}, counts array<bigint>, is_best array<boolean>"
)


class PairCounts(NamedTuple):
    """Materialized shards: a perfect hash plus slot-indexed ``pairs``, ``counts``, ``is_best``."""

    shards: DataFrame

    @classmethod
    def of(cls, partial_counts: DataFrame) -> "PairCounts":
        """Sum ``count`` by ``pair`` over a materialized DataFrame."""
        pairs = materialize(partial_counts.select("pair").distinct())
        n_shards = max(math.ceil(pairs.count() / PAIRS_PER_SHARD), 1)
        shard_id = (F.shiftright("pair", ID_BITS) % n_shards).cast("int")
        by_shard = pairs.withColumn("shard", shard_id).groupBy("shard")
        hash_shards = materialize(
            by_shard.applyInArrow(_build_hash_shard, _HASH_SHARD_SCHEMA)
        )
        count_vectors = _build_count_vectors(
            partial_counts.withColumn("shard", shard_id), publish_shards(hash_shards)
        )
        total_counts = tree_merge(
            materialize(count_vectors), ["shard"], _sum_count_vectors
        )
        cogrouped = hash_shards.groupBy("shard").cogroup(total_counts.groupBy("shard"))
        shards = cogrouped.applyInArrow(_mark_best_pairs, _COUNT_SHARD_SCHEMA)
        return cls(materialize(shards.withColumn("n_shards", F.lit(n_shards))))

    def table(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``count`` and ``is_best`` (highest count for its ``a_id``)."""
        return self.shards.selectExpr(
            "inline(arrays_zip(pairs, counts, is_best))"
        ).selectExpr(
            f"int(pairs >> {ID_BITS}) AS a_id",
            f"int(pairs % {1 << ID_BITS}) AS b_id",
            "counts AS count",
            "is_best",
        )


def look_up_pair_counts(
    shards: Sequence[pa.StructScalar], pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``counts`` and ``is_best`` for pairs in memory-mapped :class:`PairCounts` shards."""
    counts = np.zeros(len(pairs), np.int64)
    is_best = np.zeros(len(pairs), bool)
    if len(pairs):
        shards_by_id = {shard["shard"].as_py(): shard for shard in shards}
        shard_ids = (pairs >> ID_BITS) % shards[0]["n_shards"].as_py()
        order = np.argsort(shard_ids)
        for indices in np.split(order, run_starts(shard_ids[order])[1:]):
            shard = shards_by_id[shard_ids[indices[0]]]
            slots = _verified_slots(shard, pairs[indices])
            counts[indices] = shard["counts"].values.take(slots)
            is_best[indices] = shard["is_best"].values.take(slots)
    return counts, is_best


def _verified_slots(shard: pa.StructScalar, pairs: np.ndarray) -> np.ndarray:
    slots = PerfectHash(
        *(shard[field].values.to_numpy() for field in PerfectHash._fields)
    ).slots(pairs)
    if (shard["pairs"].values.to_numpy()[slots] != pairs).any():
        raise LookupError(
            "A token pair was never counted. Did the documents change meanwhile?"
        )
    return slots


def _build_hash_shard(rows: pa.Table) -> pa.Table:
    pairs = rows["pair"].to_numpy()
    perfect_hash = PerfectHash.of(pairs)
    pairs_by_slot = np.empty_like(pairs)
    pairs_by_slot[perfect_hash.slots(pairs)] = pairs
    return single_row_table(
        shard=rows["shard"][0], **perfect_hash._asdict(), pairs=pairs_by_slot
    )


def _build_count_vectors(
    partial_counts: DataFrame, shard_files: Sequence[str]
) -> DataFrame:
    """Build one vector per task and shard. Sorting lets a task hold one vector at a time."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_starts(batch["shard"].to_numpy())
            yield from (
                batch[start:stop] for start, stop in zip(starts, [*starts[1:], None])
            )

    def scatter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards_by_id = {
            shard["shard"]: shard for shard in memory_map_shards(shard_files)
        }
        for shard_id, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0]
        ):
            counts = np.zeros(len(shards_by_id[shard_id]["pairs"]), np.int64)
            for batch in shard_batches:
                slots = _verified_slots(
                    shards_by_id[shard_id], batch["pair"].to_numpy()
                )
                np.add.at(counts, slots, batch["count"].to_numpy())
            yield from single_row_table(shard=shard_id, counts=counts).to_batches()

    sorted_counts = partial_counts.sortWithinPartitions("shard")
    return sorted_counts.mapInArrow(scatter_counts, "shard int, counts array<bigint>")


def _sum_count_vectors(rows: pa.Table) -> pa.Table:
    return single_row_table(
        shard=rows["shard"][0], counts=sum(v.values.to_numpy() for v in rows["counts"])
    )


def _mark_best_pairs(hashed: pa.Table, summed: pa.Table) -> pa.Table:
    a_ids = hashed["pairs"][0].values.to_numpy() >> ID_BITS
    counts = summed["counts"][0].values.to_numpy()
    max_counts = np.zeros(a_ids.max() + 1, np.int64)
    np.maximum.at(max_counts, a_ids, counts)
    pair_stats = single_row_table(counts=counts, is_best=counts == max_counts[a_ids])
    return pa.table(
        hashed.columns + pair_stats.columns,
        hashed.column_names + pair_stats.column_names,
    )
