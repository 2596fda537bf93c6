"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

Items are grouped by length. Each group uses a window slightly shorter than its shortest item, and
every such window of every item is indexed. Documents can then be fingerprinted at a stride and
still align exactly with several windows of any item they quote, which gives several chances to
detect a quote with an edited word.

The index has one table per 16-bit band of a fingerprint. Fingerprints within Hamming distance
``radius`` differ by at most ``radius // 4`` bits in at least one band, so indexing each item window
under all those band values finds them all (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
Each candidate is then verified by comparing words over a window of exactly the item's length.

The index is built once, in parallel, as shards that the search tasks memory-map. The corpus is read
once and never shuffled, and each text is fingerprinted once for all shards. If the index is too
large to replicate to every executor, the shards stay on shared storage and each task runs the same
search on its blocks of texts against a single shard.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import (
    TokenizedTexts,
    slices_by_size,
    mix_hash,
    single_row_table,
    ranges,
    split_words,
    text_slices,
)
from payweir.llm.rows import valid_utf8_text
from payweir.llm.shards import memory_map_shards, publish_shards
from payweir.primitives.joins import lookup
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import checkpoint, materialize

# Approximate number of windows per shard, and fingerprint comparisons per batch within a task.
SHARD_WINDOWS = 1 << 14
COMPARISONS_PER_BATCH = 1 << 16
WORDS_AT_ONCE = 1 << 15
# Maximum index size an executor memory-maps, and the text block size used for larger indexes.
MAX_INDEX_BYTES = 2 << 30
BLOCK_BYTES = 16 << 20

_SHARD_SCHEMA = (
    "shortest bigint, item_ids array<bigint>, texts array<binary>, items array<bigint>, "
    "offsets array<bigint>, fingerprints binary, starts binary, entries binary"
)
_MATCHES_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "similarity": pa.float64(),
}


class MatchRule(NamedTuple):
    """Thresholds for matching a document window to a benchmark item.

    ``radius``: the maximum Hamming distance between candidate fingerprints. The search is about
    eight times cheaper at 7 than at 11, but has lower recall on copies with edited words.

    ``min_similarity``: the minimum weighted fraction of the item's shingles found in the window.
    Shingles have ``shingle_words`` words, and a shorter item is a single shingle. Shingles are
    weighted by length, so long, rare words count more. The defaults tolerate edits to about one
    word in ten.
    """

    radius: int = 11
    shingle_words: int = 2
    min_similarity: float = 0.8


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` against benchmark items (``item_id``, ``text``).

    Each item found produces one match for its best window (the earliest on ties), with ``item_id``,
    ``first_word`` (zero-based), ``n_words`` and ``similarity``. Case, punctuation and whitespace
    are ignored. Verbatim copies are always found, even for single-word items.

    Null texts, empty texts and items with no words never match. Very long texts are searched in
    chunks, without truncation. Null ids are preserved. Duplicate documents are all returned, while
    items are deduplicated. Other columns are ignored. Empty ``documents`` produce no rows, and an
    empty ``benchmark`` produces no matches.
    """
    return _with_matches(documents.select("doc_id", "text"), benchmark, rule).select(
        "row.doc_id", F.array_sort("matches").alias("matches")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that have any :func:`benchmark_matches`, preserving all columns."""
    return (
        _with_matches(documents, benchmark, rule)
        .where("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    index, index_bytes = _build_index_shards(benchmark, rule.radius)
    if index_bytes > MAX_INDEX_BYTES:
        return _with_matches_by_shard(documents, index, rule)
    shard_files = publish_shards(index)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = sorted(
            map(ItemShard, memory_map_shards(shard_files)),
            key=lambda shard: shard.group,
        )
        return (_find_matches_as_arrow(texts, shards, rule) for texts in batches)

    return documents.select(
        F.struct("*").alias("row"), find_items(valid_utf8_text()).alias("matches")
    )


def _with_matches_by_shard(
    documents: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Search each shard and join matches back on the text digest, salting duplicate texts."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, texts in (batch.columns for batch in batches):
            for chunk in slices_by_size(
                pc.binary_length(texts).to_numpy(), BLOCK_BYTES
            ):
                yield from single_row_table(
                    digests=digests[chunk], block=texts[chunk]
                ).to_batches()

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            matches = _find_matches_as_arrow(
                row["block"].values, [ItemShard(row)], rule
            )
            columns = [
                row["digests"].values,
                pa.repeat(row["shard"], len(matches)),
                matches,
            ]
            yield pa.record_batch(columns, ["digest", "shard", "matches"])

    digest = F.sha2(valid_utf8_text(), 256).alias("digest")
    texts = documents.select(digest, valid_utf8_text().alias("text"))
    shards = checkpoint(index.withColumn("shard", F.spark_partition_id()))
    # With this hint, each task reads its own texts and shard, and neither side is shuffled.
    matches_by_digest = materialize(
        texts.mapInArrow(pack_blocks, "digests array<string>, block array<string>")
        .join(shards.hint("shuffle_replicate_nl"))
        .mapInArrow(
            search_blocks, f"digest string, shard int, matches {_MATCHES_SCHEMA}"
        )
        .where("size(matches) > 0")
        .distinct()
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )
    rows = documents.select(F.struct("*").alias("row"), "doc_id", digest)
    matches = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches")
    return lookup(rows, matches_by_digest, ["digest"], spread_by="doc_id").select(
        "row", matches
    )


def _find_matches_as_arrow(
    texts: pa.Array, shards: Sequence["ItemShard"], rule: MatchRule
) -> pa.Array:
    slices = map(split_words, text_slices(texts))
    results = [
        matches for words in slices for matches in find_matches(words, shards, rule)
    ]
    return pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))


def _build_index_shards(benchmark: DataFrame, radius: int) -> tuple[DataFrame, int]:
    """Return the index shards, one per partition, and their estimated total size in bytes."""

    @F.arrow_udf("struct<shortest: bigint, windows: bigint>")
    def measure_items(texts: pa.Array) -> pa.Array:
        lengths = np.concatenate(
            [np.diff(split_words(t).offsets) for t in text_slices(texts)]
        )
        groups = list(map(LengthGroup.of, lengths.tolist()))
        columns = [
            [group.shortest for group in groups],
            lengths - [g.span - 1 for g in groups],
        ]
        return pa.StructArray.from_arrays(columns, ["shortest", "windows"])

    def build_shard(shard_items: pa.Table) -> pa.Table:
        return ItemShard.build(shard_items, radius)

    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    item_sizes = items.withColumn("size", measure_items("text")).select(
        "item_id", "text", "size.*"
    )
    items = materialize(item_sizes).where("windows > 0")
    # Each item stores its text, id and an offset; each window stores its item index and offset.
    payload = F.sum(F.expr("octet_length(text) + 12 + 16 * windows"))
    groups = items.groupBy("shortest").agg(F.sum("windows"), payload).collect()
    shard_ranges, n_shards, index_bytes = [], 0, 0
    for shortest, n_windows, payload_bytes in groups:
        n_group_shards = math.ceil(n_windows / SHARD_WINDOWS)
        shard_ranges.append((shortest, n_shards, n_group_shards))
        n_shards += n_group_shards
        index_bytes += payload_bytes + HammingIndex.size(
            n_windows, radius, n_group_shards
        )
    shard_lookup = create_local_dataframe(
        benchmark.sparkSession, shard_ranges, "shortest bigint, base int, shards int"
    )
    sharded_items = items.join(F.broadcast(shard_lookup), "shortest").withColumn(
        "shard", F.expr("int(base + pmod(xxhash64(item_id, text), shards))")
    )
    items_by_shard = sharded_items.repartitionById(max(n_shards, 1), "shard").groupBy(
        "shard"
    )
    return items_by_shard.applyInArrow(build_shard, _SHARD_SCHEMA), index_bytes


class LengthGroup(NamedTuple):
    """A bucket of items whose lengths range from ``shortest`` words to a third longer.

    Fingerprints are computed over a ``window`` of word bigrams, or the unigram of a one-word item.
    """

    shortest: int

    @classmethod
    def of(cls, length: int) -> "LengthGroup":
        shortest = 1
        while (next_shortest := max(shortest + 1, shortest * 4 // 3)) <= length:
            shortest = next_shortest
        return cls(shortest)

    @property
    def voter_words(self) -> int:
        return min(self.shortest, 2)

    @property
    def window(self) -> int:
        """The number of n-grams in a window. Always odd, so the majority vote cannot tie."""
        return (self.shortest - 1) * 7 // 10 | 1

    @property
    def span(self) -> int:
        """The number of words in a window."""
        return self.window + self.voter_words - 1

    @property
    def stride(self) -> int:
        return math.ceil((self.shortest - self.span + 1) / 2)


class HammingIndex(NamedTuple):
    """An index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a probe.

    Bucket k begins at ``entries[starts[k]]``, where k enumerates the values of all four bands.
    """

    fingerprints: np.ndarray
    starts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        values = np.arange(1 << 16, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // 4]
        tables = [
            (band[:, None] ^ masks).ravel() for band in _split_into_bands(fingerprints)
        ]
        sizes = [np.bincount(keys, minlength=1 << 16) for keys in tables]
        entries = [
            np.argsort(keys, stable=True).astype(np.int32) // len(masks)
            for keys in tables
        ]
        starts = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int32)
        return cls(fingerprints, starts, np.concatenate(entries))

    @staticmethod
    def size(n_fingerprints: int, radius: int, n_indexes: int = 1) -> int:
        """Return the total bytes across ``n_indexes``; about 2 KB per fingerprint at radius 11."""
        n_masks = sum(math.comb(16, bits) for bits in range(radius // 4 + 1))
        return 8 * n_fingerprints + 4 * (
            n_indexes * ((4 << 16) + 1) + 4 * n_masks * n_fingerprints
        )

    def search(self, probes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
        """Yield matching (probe, stored fingerprint) index pairs, each up to once per band."""
        keys = (_split_into_bands(probes) + (np.arange(4) << 16)[:, None]).ravel()
        starts = self.starts.take(keys)
        queries = np.tile(probes, 4)
        sizes = self.starts.take(keys + 1) - starts
        for chunk in slices_by_size(sizes, COMPARISONS_PER_BATCH):
            candidates = self.entries.take(ranges(starts[chunk], sizes[chunk]))
            diff_bits = np.repeat(
                queries[chunk], sizes[chunk]
            ) ^ self.fingerprints.take(candidates)
            hits = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
            key_indices = chunk.start + np.searchsorted(
                np.cumsum(sizes[chunk]), hits, "right"
            )
            yield from zip(
                (key_indices % len(probes)).tolist(), candidates[hits].tolist()
            )


class ItemShard:
    """A shard of items from one length group, with an ``index`` of their window fingerprints.

    ``items`` and ``offsets`` map each indexed window to its item and word offset.
    """

    def __init__(self, row: pa.StructScalar):
        self.group = LengthGroup(row["shortest"].as_py())
        self.ids = row["item_ids"].values
        self.texts = row["texts"].values
        self.items, self.offsets = (
            row[name].values.to_numpy() for name in ("items", "offsets")
        )
        types = zip(HammingIndex._fields, (np.uint64, np.int32, np.int32))
        self.index = HammingIndex(
            *(np.frombuffer(row[n].as_buffer(), dtype) for n, dtype in types)
        )

    @staticmethod
    def build(shard_items: pa.Table, radius: int) -> pa.Table:
        """Build a shard row from items (``item_id``, ``text``) with the same ``shortest`` value."""
        group = LengthGroup(shard_items["shortest"][0].as_py())
        words = split_words(shard_items["text"].combine_chunks())
        counts = np.diff(words.offsets) - group.span + 1
        items = np.repeat(np.arange(len(shard_items)), counts)
        offsets = ranges(0 * counts, counts)
        bit_counts = _cumulative_bit_counts(
            words.hashes(), group.voter_words, group.window
        )
        starts = words.offsets[items] + offsets
        fingerprints = _majority(
            bit_counts[starts], bit_counts[starts + group.window], group.window
        )
        index = HammingIndex.of(fingerprints, radius)
        return single_row_table(
            shortest=shard_items["shortest"][0],
            item_ids=shard_items["item_id"].combine_chunks(),
            texts=pa.array(
                b" ".join(words.spelled(*bounds)) for bounds in pairwise(words.offsets)
            ),
            items=items,
            offsets=offsets,
            **{
                name: pa.scalar(array.tobytes())
                for name, array in index._asdict().items()
            },
        )


def find_matches(
    words: TokenizedTexts, shards: Sequence[ItemShard], rule: MatchRule
) -> list[list[tuple]]:
    """Return the verified matches for each text. ``shards`` must be sorted by length group."""
    matches = [[] for _ in words.offsets[1:]]
    for (row, shard, item), starts in _find_candidates(
        words, shards, rule.radius
    ).items():
        item_words = shard.texts[item].as_py().split(b" ")
        size = min(rule.shingle_words, len(item_words))
        item_shingles, (text_start, text_end) = (
            _count_shingles(item_words, size),
            words.offsets[row : row + 2].tolist(),
        )
        best = (0.0, 0, 0)
        for start in sorted(starts):
            low = max(start, text_start)
            high = min(start + len(item_words), text_end)
            similarity = weighted_containment(
                item_shingles, _count_shingles(words.spelled(low, high), size)
            )
            if similarity > best[0]:
                best = (similarity, low - text_start, high - low)
            if similarity == 1:
                break
        if best[0] >= rule.min_similarity:
            matches[row].append((shard.ids[item].as_py(), *best[1:], best[0]))
    return matches


def _find_candidates(
    words: TokenizedTexts, shards: Sequence[ItemShard], radius: int
) -> dict[tuple, set[int]]:
    """Map each (text, shard, item) candidate to the word offsets where a match may start.

    Very long texts are fingerprinted in chunks that overlap by the longest window.
    """
    hashes, candidates = words.hashes(), {}
    longest = max((shard.group.window for shard in shards), default=0)
    for chunk_start in range(0, len(hashes), WORDS_AT_ONCE):
        chunk = hashes[chunk_start : chunk_start + WORDS_AT_ONCE + longest]
        get_bit_counts = cache(partial(_cumulative_bit_counts, chunk, longest=longest))
        for group, group_shards in groupby(shards, lambda shard: shard.group):
            counts = get_bit_counts(group.voter_words)
            window = group.window
            stride = group.stride
            probes = _majority(counts[:-window:stride], counts[window::stride], window)
            for shard in group_shards:
                for probe, entry in set(shard.index.search(probes, radius)):
                    position = chunk_start + probe * stride
                    row = (
                        int(words.offsets.searchsorted(position + window // 2, "right"))
                        - 1
                    )
                    starts = candidates.setdefault(
                        (row, shard, int(shard.items[entry])), set()
                    )
                    starts.add(position - int(shard.offsets[entry]))
    return candidates


def _count_shingles(words: list[bytes], size: int) -> Counter:
    return Counter(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))


def weighted_containment(item: Counter, window: Counter) -> float:
    """Return the length-weighted fraction of the item's shingle multiset found in the window."""

    def total_weight(shingles: Counter) -> int:
        return sum(len(shingle) * count for shingle, count in shingles.items())

    return total_weight(item & window) / total_weight(item)


def _cumulative_bit_counts(
    hashes: np.ndarray, voter_words: int, longest: int
) -> np.ndarray:
    """Return the exclusive prefix sums of each bit over the unigram or bigram hashes.

    Several counters are packed into each machine word. They overflow into each other, but
    differences between the packed words are exact over at most ``longest`` n-grams.
    """
    ngram_hashes = hashes if voter_words == 1 else mix_hash(hashes[:-1]) + hashes[1:]
    counter_dtype = np.min_scalar_type(longest)
    bits = np.unpackbits(mix_hash(mix_hash(ngram_hashes)).view(np.uint8))
    bit_counts = np.zeros((len(bits) // 64 + 1, 64), counter_dtype)
    bit_counts[1:] = bits.reshape(-1, 64)
    return np.cumsum(bit_counts.view(np.uint64), axis=0).view(counter_dtype)


def _majority(before: np.ndarray, after: np.ndarray, voters: int) -> np.ndarray:
    """Compute each window's SimHash from the cumulative bit counts at its start and end."""
    bit_counts = (after.view(np.uint64) - before.view(np.uint64)).view(after.dtype)
    return np.packbits(bit_counts > voters // 2).view(np.uint64)


def _split_into_bands(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, 4).T
