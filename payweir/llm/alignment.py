"""Align the output of two tokenizers and weight each link by its document frequency.

Both tokenizers encode the text with a leading space and treat special tokens as plain text. Tokens
are split into groups at shared token boundaries, and within a group every A token is linked to
every B token. These links map per-token labels, losses or logits between the two vocabularies.

The first pass computes partial counts of linked id pairs in each task, which
:mod:`payweir.llm.pair_counts` aggregates. The second pass realigns the documents and does a
map-side lookup of their pair counts. Texts and tokens are never shuffled or persisted.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import (
    slices_by_size,
    get_buffer_and_offsets,
    ranges,
    run_starts,
)
from payweir.llm.pair_counts import ID_BITS, PairCounts, look_up_pair_counts
from payweir.llm.rows import text_or_empty
from payweir.llm.shards import memory_map_shards, publish_shards
from payweir.llm.vocabularies import SLICE_BYTES, Vocabulary
from payweir.workspace import materialize

# Per-task limits: links expanded at a time, and pairs buffered before flushing partial counts.
LINKS_PER_BATCH = 1 << 18
MAX_BUFFERED_PAIRS = 1 << 20

_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_GROUPS_SCHEMA = "array<struct<a_ids: array<int>, b_ids: array<int>>>"


def align_token_groups(documents: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and its ordered ``groups`` of aligned ``a_ids`` and ``b_ids``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it fails to round-trip through
    either tokenizer. Long texts are not truncated. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, aligned in _iter_aligned_slices(batches, a, b):
            groups = pa.StructArray.from_arrays(
                [aligned.a, aligned.b], ["a_ids", "b_ids"]
            )
            groups_by_text = pa.ListArray.from_arrays(
                aligned.offsets.astype(np.int32), groups
            )
            yield pa.record_batch({"doc_id": doc_ids, "groups": groups_by_text})

    return _normalise_spaces(documents).mapInArrow(
        align_partition, f"doc_id bigint, groups {_GROUPS_SCHEMA}"
    )


def count_linked_pairs(
    documents: DataFrame, a: Vocabulary, b: Vocabulary
) -> PairCounts:
    """Count the rows in which each token id pair is linked by :func:`align_token_groups`."""

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = pa.schema({"pair": pa.int64(), "count": pa.int64()}).empty_table()
        for _, aligned in _iter_aligned_slices(batches, a, b):
            for pairs in aligned.pairs_by_text():
                new_counts = pa.table(
                    pc.value_counts(pairs).flatten(), counts.column_names
                )
                by_pair = pa.concat_tables([counts, new_counts]).group_by(
                    "pair", use_threads=False
                )
                counts = by_pair.aggregate([("count", "sum")]).rename_columns(
                    new_counts.column_names
                )
                if len(counts) > MAX_BUFFERED_PAIRS:
                    yield from counts.to_batches()
                    counts = counts[:0]
        yield from counts.to_batches()

    partial_counts = _normalise_spaces(documents).mapInArrow(
        count_partition_pairs, "pair bigint, count bigint"
    )
    return PairCounts.of(materialize(partial_counts))


def score_alignments(documents: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Score each row's token alignment against corpus-wide pair counts.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the row's tokens, groups and links.
    ``count_sum`` is the sum of its links' document frequencies, and ``n_best`` counts the links
    that are the most frequent for their A id, including ties. ``groups_sha256`` is the hash of the
    ids serialized in the format ``1,2|3;4|5,6``.

    A text with no tokens gets zero counts and an empty hash. Duplicate rows count as separate
    documents. Nulls, long texts, other columns and empty input are handled as in
    :func:`align_token_groups`.
    """
    shard_files = publish_shards(count_linked_pairs(documents, a, b).shards)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = memory_map_shards(shard_files)
        for doc_ids, aligned in _iter_aligned_slices(batches, a, b):
            sums = np.zeros((3, len(doc_ids)), np.int64)
            for text_indices, pairs, link_counts in aligned.links():
                encoded = pc.dictionary_encode(pairs)
                doc_freqs, is_best = look_up_pair_counts(
                    shards, encoded.dictionary.to_numpy()
                )
                pair_indices = encoded.indices.to_numpy()
                starts = run_starts(text_indices)
                for total, weight in zip(
                    sums, (1, is_best[pair_indices], doc_freqs[pair_indices])
                ):
                    total[text_indices[starts]] += np.add.reduceat(
                        link_counts * weight, starts
                    )
            token_offsets = (
                side.offsets.to_numpy()[aligned.offsets]
                for side in (aligned.a, aligned.b)
            )
            sizes = (
                np.diff(offsets).astype(np.int64)
                for offsets in (*token_offsets, aligned.offsets)
            )
            columns = [doc_ids, *sizes, *sums, aligned.digests()]
            yield pa.record_batch(
                columns, ["doc_id", *_METRIC_COLUMNS, "groups_sha256"]
            )

    metrics_ddl = ", ".join(f"{name} bigint" for name in ("doc_id", *_METRIC_COLUMNS))
    return _normalise_spaces(documents).mapInArrow(
        score_partition, f"{metrics_ddl}, groups_sha256 string"
    )


class Alignment(NamedTuple):
    """Token ids per group for ``a`` and ``b``. The groups of text ``i`` start at ``offsets[i]``."""

    a: pa.ListArray
    b: pa.ListArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *vocabularies: Vocabulary) -> "Alignment":
        encoded = [vocabulary.encode(texts) for vocabulary in vocabularies]
        boundaries = []
        is_lossless = np.ones(len(texts), bool)
        for vocabulary, ids in zip(vocabularies, encoded):
            data, starts = get_buffer_and_offsets(vocabulary.spellings.take(ids.values))
            offsets_buffer = pa.py_buffer(starts[ids.offsets.to_numpy()])
            decoded = pa.Array.from_buffers(
                pa.large_binary(), len(texts), [None, offsets_buffer, data]
            )
            is_lossless &= np.asarray(pc.equal(decoded, texts.cast(pa.large_binary())))
            boundaries.append(starts)
        if not is_lossless.all():
            return cls.of(pc.if_else(is_lossless, texts, ""), *vocabularies)
        data, text_starts = get_buffer_and_offsets(texts)
        boundary_counts = np.zeros(len(data) + 1, np.uint8)
        for starts in boundaries:
            boundary_counts[starts] += 1
        group_offsets = (
            np.flatnonzero(boundary_counts[starts] == 2).astype(np.int32)
            for starts in boundaries
        )
        sides = [
            pa.ListArray.from_arrays(offsets, ids.values)
            for offsets, ids in zip(group_offsets, encoded)
        ]
        return cls(
            *sides, np.searchsorted(np.flatnonzero(boundary_counts == 2), text_starts)
        )

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (text indices, id pairs, per-group link counts) in text order.

        The tokenizers may share no boundary within a long repetitive sequence, producing one large
        group. Pairing only distinct ids avoids a cost quadratic in that group's length.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = map(
            _count_ids_per_group, (self.a, self.b)
        )
        b_sizes = np.bincount(b_groups)
        b_starts = np.cumsum(b_sizes) - b_sizes
        group_to_text = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
        for chunk in slices_by_size(b_sizes[a_groups], LINKS_PER_BATCH):
            groups = a_groups[chunk]
            sizes = b_sizes[groups]
            b_indices = ranges(b_starts[groups], sizes)
            yield (
                np.repeat(group_to_text[groups], sizes),
                np.repeat(a_ids[chunk] << ID_BITS, sizes) | b_ids[b_indices],
                np.repeat(a_counts[chunk], sizes) * b_counts[b_indices],
            )

    def pairs_by_text(self) -> Iterator[pa.Array]:
        """Yield batches of linked pairs, deduplicated within each text."""
        pending_text = 0
        pending_pairs = np.zeros(0, np.int64)
        for text_indices, pairs, _ in self.links():
            encoded = pc.dictionary_encode(np.concatenate([pending_pairs, pairs]))
            text_indices = np.concatenate(
                [np.full(len(pending_pairs), pending_text), text_indices]
            )
            text_indices, pair_indices, _ = _count_group_id_pairs(
                text_indices, encoded.indices.to_numpy()
            )
            pairs = encoded.dictionary.to_numpy()[pair_indices]
            pending_text = text_indices[-1]
            # Buffer the last text's pairs, since it may continue in the next batch.
            completed_pairs, pending_pairs = np.split(
                pairs, [np.searchsorted(text_indices, pending_text)]
            )
            yield pa.array(completed_pairs)
        yield pa.array(pending_pairs)

    def digests(self) -> pa.Array:
        a_offsets = self.a.offsets.to_numpy()
        b_offsets = self.b.offsets.to_numpy()
        sizes = np.column_stack([np.diff(a_offsets), np.diff(b_offsets)]).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.a)), sizes)
        ids = np.empty(len(is_a), np.intp)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = (
            self.a.values,
            self.b.values,
        )
        id_strings = _build_number_string_table(ids.max(initial=0)).take(ids)
        separators = id_strings.view(np.uint8)[
            id_strings.itemsize - 1 :: id_strings.itemsize
        ]
        separators[a_offsets[1:] + b_offsets[:-1] - 1] = ord("|")
        separators[a_offsets[1:] + b_offsets[1:] - 1] = ord(";")
        strings_by_text = np.split(
            id_strings, (a_offsets + b_offsets)[self.offsets[1:-1]]
        )
        serialized = (
            strings.tobytes().translate(None, b" ")[:-1] for strings in strings_by_text
        )
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in serialized]
        )


def _build_number_string_table(max_id: int) -> np.ndarray:
    """Format ids 0 to ``max_id`` with a trailing comma, space-padded to a multiple of 8 bytes."""
    width = len(str(max_id)) // 8 * 8 + 8
    digits = pa.array(np.arange(max_id + 1)).cast(pa.string())
    data, _ = get_buffer_and_offsets(
        pc.ascii_lpad(pc.binary_join_element_wise(digits, "", ","), width)
    )
    return np.frombuffer(data, f"V{width}")


def _normalise_spaces(documents: DataFrame) -> DataFrame:
    text = F.nullif(F.try_validate_utf8(text_or_empty()), F.lit(""))
    prefixed_text = F.coalesce(F.concat(F.lit(" "), text), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint"), prefixed_text.alias("text"))


def _iter_aligned_slices(
    batches: Iterator[pa.RecordBatch], a: Vocabulary, b: Vocabulary
) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in batches:
        for chunk in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch["doc_id"][chunk], Alignment.of(batch["text"][chunk], a, b)


def _count_ids_per_group(
    groups: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _count_group_id_pairs(
        groups.value_parent_indices().to_numpy(), groups.values.to_numpy()
    )


def _count_group_id_pairs(
    group_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group index, id) pairs and their counts as three arrays."""
    packed_keys = np.sort(group_indices.astype(np.int64) << ID_BITS | ids)
    starts = run_starts(packed_keys)
    distinct = packed_keys[starts]
    return (
        distinct >> ID_BITS,
        distinct & ((1 << ID_BITS) - 1),
        np.diff(starts, append=len(packed_keys)),
    )
