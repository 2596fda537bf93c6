"""Exact substring deduplication: remove long substrings that occur earlier in a corpus.

A *window* is a substring of exactly the minimum length. Suffix arrays find repeated windows within
blocks of bounded size (:mod:`payweir.llm.burrows_wheeler`); this module co-locates identical
windows in the same block:

1. A window's *anchor* is its minimizer: the substring of a fixed, shorter length with the lowest
   hash. Identical windows have identical anchors. Only anchors are shuffled, and most occur once.
2. Windows that share an anchor are routed to the shard of one text chunk that contains it.
   Adjacent anchors in duplicated text select the same chunk, so their windows are shuffled as a
   single *passage*.
3. A very common anchor, or a shard that many anchors map to, is salted across several shards, each
   of which is deduplicated locally. The remaining windows are searched again with longer, more
   selective anchors.

Hashes are used only for partitioning. Every removal is based on an exact byte match.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweir.llm import burrows_wheeler
from payweir.llm.arrays import (
    slices_by_size,
    sliding_uint64,
    mix_hash,
    ranges,
    run_starts,
)
from payweir.llm.rows import document_key, first_per_key, text_or_empty
from payweir.workspace import materialize, releasing_shuffles

# Anchor length for each pass, as a fraction of the window. Later passes use the whole window.
ANCHOR_LENGTH_FRACTIONS = (0.32, 0.72)
PIECE_WINDOWS = 1 << 16
BLOCK_BYTES = 1 << 17
SHARD_BYTES = 1 << 20
MAX_LENGTH = 1 << 16

CENSUS_ONE_IN = 32
OCCURRENCES_PER_SHARD = 64
MAX_COMMON_ANCHORS = 200_000
PIECES_PER_SHARD = 256
MAX_SKEWED_SHARDS = 200_000

_SOURCE_COLUMNS = ("doc_id", "text_hash", "origin")
_SOURCE_SCHEMA = "doc_id bigint, text_hash bigint, origin bigint"
_POSITION_MASK = np.uint64((1 << 18) - 1)


class _Passage(NamedTuple):
    """A slice of a document's bytes, starting at offset ``origin``.

    ``is_partial`` means that identical windows may exist in other shards or blocks.
    """

    doc_id: int | None
    text_hash: int
    origin: int
    data: bytes
    shard: int
    is_partial: bool

    def order(self) -> tuple:
        return self.doc_id is None, self.doc_id or 0, self.text_hash, self.origin


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 100
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document, overlaps included. Matches never span documents. Each output row has the ``doc_id``,
    ``n_bytes``, the maximal ``removed`` byte ranges (``start``, exclusive ``end``) and the ``kept``
    bytes, which may be split in the middle of a character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and share its result; different texts with the same id are ordered by hash. Very
    long texts are searched in full. Other columns are ignored, and empty input produces empty
    output.
    """
    if not 8 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must lie between 8 and {MAX_LENGTH}.")
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    pending = texts.selectExpr("key.*", "0L AS origin", "data")
    repeated_ranges = []
    for fraction in chain(ANCHOR_LENGTH_FRACTIONS, repeat(1)):
        with releasing_shuffles(documents.sparkSession):
            results = materialize(
                _find_repeated_ranges(
                    pending, min_length, max(8, round(fraction * min_length))
                )
            )
        repeated_ranges.append(results.where("data IS NULL"))
        pending = results.where("data IS NOT NULL").select(*_SOURCE_COLUMNS, "data")
        if pending.isEmpty():
            break
    spans = materialize(
        reduce(DataFrame.unionByName, repeated_ranges)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.expr("sort_array(collect_list(struct(origin AS start, end))) AS spans"))
    )
    return (
        texts.join(spans, "key", "left")
        .select("key.doc_id", "data", "spans")
        .mapInArrow(
            _remove_spans_from_batches,
            "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
            "kept binary",
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the repeated byte ranges (``data`` is null) and the ranges that need another pass."""
    # The join key types must match, including nullability, or the texts are shuffled twice.
    source_key = (
        F.struct(*_SOURCE_COLUMNS).cast(f"struct<{_SOURCE_SCHEMA}>").alias("source")
    )
    # Materialize the assignments to release the anchor shuffle before the text shuffle starts.
    assignments = materialize(
        _assign_runs_to_shards(texts, length, anchor_length)
        .groupBy(source_key)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(start, stop, shard, is_partial))) AS marks"
            )
        )
    )
    passages = (
        first_per_key(texts.select(source_key, "data"), "source")
        .join(assignments, "source")
        .select("source.*", "data", "marks")
        .mapInArrow(
            partial(_extract_passages, length=length),
            f"{_SOURCE_SCHEMA}, data binary, shard bigint, is_partial boolean",
        )
    )
    return (
        _split_skewed_shards(passages, assignments)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_search_blocks, length=length),
            f"{_SOURCE_SCHEMA}, end bigint, data binary",
        )
    )


def _split_skewed_shards(passages: DataFrame, assignments: DataFrame) -> DataFrame:
    """Salt the shards that receive the most text chunks, splitting them into partial shards."""
    shard_chunks = (
        f"transform(marks, mark -> struct(mark.shard, mark.start div {PIECE_WINDOWS}))"
    )
    skewed_shards = (
        assignments.selectExpr(
            f"inline(array_distinct({shard_chunks})) AS (shard, piece)"
        )
        .groupBy("shard")
        .agg(F.ceil(F.count("*") / PIECES_PER_SHARD).alias("parts"))
        .where("parts > 1")
        .orderBy(F.desc("parts"), "shard")
        .limit(MAX_SKEWED_SHARDS)
    )
    salted_shard = F.xxhash64("shard", F.pmod(F.xxhash64(*_SOURCE_COLUMNS), "parts"))
    return passages.join(F.broadcast(skewed_shards), "shard", "left").select(
        *_SOURCE_COLUMNS,
        "data",
        F.nvl2("parts", salted_shard, "shard").alias("shard"),
        (F.col("is_partial") | F.isnotnull("parts")).alias("is_partial"),
    )


def _assign_runs_to_shards(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, each with its ``shard``."""

    def extract_anchor_runs(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_iter_anchor_runs, length=length, anchor_length=anchor_length),
            f"{_SOURCE_SCHEMA}, start bigint, stop bigint, anchor bigint, occurrences bigint",
        )

    chunk_id = F.xxhash64(*_SOURCE_COLUMNS, F.expr(f"start div {PIECE_WINDOWS}"))
    # Once the anchor spans the whole window, a per-anchor shard holds only copies of that window.
    shard_key = chunk_id if anchor_length < length else F.col("anchor")
    sample = texts.where(F.xxhash64(*_SOURCE_COLUMNS) % CENSUS_ONE_IN == 0)
    runs = extract_anchor_runs(texts).join(
        F.broadcast(_find_common_anchors(extract_anchor_runs(sample), shard_key)),
        "anchor",
        "left",
    )
    # Common anchors already have a shard, so salt them: their runs need not be co-located.
    salted_runs = runs.select(
        *_SOURCE_COLUMNS,
        "start",
        "stop",
        "occurrences",
        F.nvl2("shares", F.xxhash64("anchor", chunk_id), "anchor").alias("anchor"),
        F.when(
            F.isnotnull("shares"), F.xxhash64("home", F.pmod(chunk_id, "shares"))
        ).alias("share"),
    )
    by_anchor = Window.partitionBy("anchor")
    return salted_runs.withColumns(
        {
            "is_partial": F.isnotnull("share"),
            "shard": F.coalesce("share", F.min(shard_key).over(by_anchor)),
            "occurrences": F.sum("occurrences").over(by_anchor),
        }
    ).where("is_partial OR occurrences > 1")


def _find_common_anchors(census: DataFrame, shard_key: Column) -> DataFrame:
    """Return the most frequent anchors in a sample.

    Each has a base shard (``home``) and a number of salt buckets (``shares``). The list affects
    only load balancing, never the result. Bucket counts are powers of eight so that anchors in the
    same passage usually get the same count.
    """
    estimated_buckets = F.count("*") * CENSUS_ONE_IN / OCCURRENCES_PER_SHARD
    n_buckets = F.pow(8, F.round(F.log2(estimated_buckets) / 3)).cast("bigint")
    return (
        census.groupBy("anchor")
        .agg(F.min(shard_key).alias("home"), n_buckets.alias("shares"))
        .where("shares > 1")
        .orderBy(F.desc("shares"), "anchor")
        .limit(MAX_COMMON_ANCHORS)
    )


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into runs ``start .. stop - 1`` that share an anchor."""
    for batch in batches:
        n_windows = np.maximum(
            pc.binary_length(batch["data"]).to_numpy() - length + 1, 0
        )
        n_chunks = -(-n_windows // PIECE_WINDOWS)
        rows = np.repeat(np.arange(len(batch)), n_chunks)
        offsets = ranges(np.zeros(len(batch), int), n_chunks) * PIECE_WINDOWS
        sizes = np.minimum(n_windows[rows] - offsets, PIECE_WINDOWS) + length - 1
        texts, sources = batch["data"], batch.select(_SOURCE_COLUMNS)
        for chunk_slice in slices_by_size(sizes, PIECE_WINDOWS):
            locations = zip(rows[chunk_slice], offsets[chunk_slice], sizes[chunk_slice])
            data = b"".join(
                texts[i].as_buffer()[pos : pos + size] for i, pos, size in locations
            )
            chunk, start, stop, *rest = _compute_anchor_runs(
                data, sizes[chunk_slice], length, anchor_length
            )
            chunk += chunk_slice.start
            columns = [start + offsets[chunk], stop + offsets[chunk], *rest]
            yield pa.record_batch(
                [*sources.take(rows[chunk]).columns, *columns],
                [*_SOURCE_COLUMNS, "start", "stop", "anchor", "occurrences"],
            )


def _compute_anchor_runs(
    data: bytes, sizes: np.ndarray, length: int, anchor_length: int
) -> tuple:
    """Return (chunk, start, stop, anchor, occurrences) for the runs in concatenated chunks."""
    hashes = mix_hash(
        _sliding_window_reduce(
            sliding_uint64(data), 8, anchor_length, lambda a, b: mix_hash(a) + b
        )
    )
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_window_reduce(
        sort_keys, 1, length - anchor_length + 1, np.minimum
    )[: len(data) - length + 1]

    offsets = np.cumsum(sizes) - sizes
    chunk_stops = offsets + sizes - length + 1
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[offsets] = True
    start = np.flatnonzero(is_run_start)
    chunk = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.append(start[1:], len(minimizers)), chunk_stops[chunk])
    chunk, start, stop = (column[start < stop] for column in (chunk, start, stop))
    anchor = hashes[minimizers[start] & _POSITION_MASK].view(np.int64)

    # Periodic text selects the same anchor repeatedly; merge those occurrences into one run.
    first_indices = run_starts(chunk, anchor)
    occurrences = np.diff(first_indices, append=len(anchor))
    chunk, start, stop = (
        chunk[first_indices],
        start[first_indices],
        stop[first_indices + occurrences - 1],
    )
    return (
        chunk,
        start - offsets[chunk],
        stop - offsets[chunk],
        anchor[first_indices],
        occurrences,
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` positions to ``target_width`` positions."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_passages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs assigned to the same shard and extract their bytes from the text."""
    for batch in batches:
        rows = pc.list_parent_indices(batch["marks"]).to_numpy()
        start, stop, shard, is_partial = map(
            np.asarray, batch["marks"].flatten().flatten()
        )
        segment_ids = np.cumsum(start != np.roll(stop, 1))
        first_indices = run_starts(rows, shard, segment_ids, start // PIECE_WINDOWS)
        ends = stop[np.append(first_indices[1:], len(rows)) - 1] + length - 1
        rows, start, texts = (
            rows[first_indices],
            start[first_indices],
            batch["data"].to_pylist(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + start,
                "data": [texts[i][a:b] for i, a, b in zip(rows, start, ends)],
                "shard": shard[first_indices],
                "is_partial": is_partial[first_indices],
            }
        )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for block in _pack_blocks(map(_Passage._make, rows)):
        if results := list(_search_block(block, length)):
            *int_columns, data = zip(*results)
            columns = [pa.array(column, pa.int64()) for column in int_columns]
            yield pa.record_batch(
                [*columns, pa.array(data, pa.binary())],
                [*_SOURCE_COLUMNS, "end", "data"],
            )


def _pack_blocks(passages: Iterable[_Passage]) -> Iterator[list[_Passage]]:
    """Pack whole shards into blocks, splitting oversized shards into partial ones."""
    block, block_bytes = [], 0
    for _, shard in groupby(passages, attrgetter("shard")):
        buffer, buffer_bytes, was_split = [], 0, False
        for passage in shard:
            if buffer_bytes >= SHARD_BYTES:
                yield [buffered._replace(is_partial=True) for buffered in buffer]
                buffer, buffer_bytes, was_split = [], 0, True
            buffer.append(passage._replace(is_partial=True) if was_split else passage)
            buffer_bytes += len(passage.data)
        block += buffer
        block_bytes += buffer_bytes
        if block_bytes >= BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _search_block(block: list[_Passage], length: int) -> Iterator[tuple]:
    """Yield a block's repeated ranges and the unmatched ranges of its partial passages."""
    first_by_data: dict[bytes, _Passage] = {}
    for passage in sorted(block, key=_Passage.order):
        if first_by_data.setdefault(passage.data, passage) is not passage:
            yield *passage[:3], passage.origin + len(passage.data), None
    passages = list(first_by_data.values())
    text = np.frombuffer(b"".join(first_by_data), np.uint8)
    sizes = np.array([len(data) for data in first_by_data])
    offsets = np.cumsum(sizes) - sizes
    is_window = np.zeros(len(text), bool)
    is_window[ranges(offsets, sizes - length + 1)] = True
    is_repeated = burrows_wheeler.mark_repeated_windows(text, is_window, length)
    is_partial = np.repeat([passage.is_partial for passage in passages], sizes)

    for mask, search_again in (
        (is_repeated, False),
        (is_window & is_partial & ~is_repeated, True),
    ):
        starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        passage_ids = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - offsets[passage_ids]
        ends = stops - offsets[passage_ids] + length - 1
        for i, start, end in zip(passage_ids.tolist(), starts.tolist(), ends.tolist()):
            doc_id, text_hash, origin, data = passages[i][:4]
            pending_data = data[start:end] if search_again else None
            yield doc_id, text_hash, origin + start, origin + end, pending_data


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Remove each text's sorted ``spans``, merging those that overlap or are adjacent."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for input_batch in batches:
        sizes = pc.binary_length(input_batch["data"]).cast(pa.int64())
        for row_slice in slices_by_size(sizes.to_numpy(), SHARD_BYTES):
            batch = input_batch[row_slice]
            removed_spans = [
                _merged(spans or []) for spans in batch["spans"].to_pylist()
            ]
            remaining_bytes = map(
                _remove_byte_ranges, batch["data"].to_pylist(), removed_spans
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes[row_slice],
                    "removed": pa.array(removed_spans, spans_type),
                    "kept": pa.array(remaining_bytes, pa.binary()),
                }
            )


def _merged(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_byte_ranges(data: bytes, spans: list[dict]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
