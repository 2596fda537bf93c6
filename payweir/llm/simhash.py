"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight bytes.
The index is keyed by (position, byte). A pair that shares that many posting lists is a candidate,
and its Hamming distance is then verified.

The index is sharded so that candidate pairs are never shuffled. With the eight positions split
into ``7 - d`` groups, a candidate pair must match on two bytes of one group, so both fingerprints
land in the shard for those two bytes. A large shard is split into blocks, and each pair of blocks
forms a tile. A task counts matches within its tiles and emits only a spanning forest of the edges.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payweir.llm.arrays import slices_by_size, ranges, run_starts
from payweir.llm.rows import document_key, first_per_key, pack_rows, text_or_empty
from payweir.primitives.graphs import connected_components
from payweir.primitives.joins import lookup
from payweir.workspace import materialize

SHINGLE_SEED = 42
BLOCK_FINGERPRINTS = 32_768
TALLIES_AT_ONCE = 1 << 21
SHINGLES_PER_BATCH = 1 << 14


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 7), and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are all returned. Rows with a null
    id are matched too; a component containing only such rows has a null id. Very long texts use
    all their shingles, and a tied bit is 0. Other columns are ignored, and empty input produces
    empty output.
    """
    return _with_first_document(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, nulls last. Ties are broken by row contents.
    """
    grouped = _with_first_document(documents, shingle_words, max_distance)
    canonical_keys = grouped.where("key = first.key").select("key").distinct()
    content_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    deduplicated = first_per_key(pack_rows(documents), "key", content_hash)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text as a bigint.

    Each bit is the majority bit across the XXH64 hashes of the text's word shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(data.as_py()) for data in texts], pa.int64())

    return simhash(text.cast("binary"))


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("Only distances from 0 to 7 guarantee a shared byte.")
    min_matches = 8 - max_distance
    shard_positions = _shard_positions(min_matches)
    other_positions = np.array(
        [np.setdiff1d(range(8), shared) for shared in shard_positions]
    )
    remaining_matches = min_matches - len(shard_positions[0])

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, values in _iter_complete_tiles(batches):
            all_bytes = values.view(np.uint8).reshape(-1, 8)
            indexed_bytes = np.take_along_axis(
                all_bytes, other_positions[tile_ids >> 58], axis=1
            )
            roots = _find_tile_components(
                tile_ids,
                values.view(np.uint64),
                indexed_bytes,
                remaining_matches,
                max_distance,
            )
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )

    tiles = _assign_tiles(fingerprints, shard_positions)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(find_tile_edges, "a bigint, b bigint")


def _with_first_document(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its component's ``first`` document."""
    fingerprinted = materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row_number"),
        )
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key"))
    deduplicated = materialize(
        fingerprinted.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    edges = find_spanning_edges(deduplicated.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    first_per_component = (
        components.join(deduplicated, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"))
    )
    connected = lookup(
        components, first_per_component, ["component"], spread_by="fingerprint"
    )
    resolved = deduplicated.join(connected, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first_linked, first) AS first"
    )
    return lookup(fingerprinted, resolved, ["fingerprint"], spread_by="row_number")


def _shard_positions(min_matches: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that any ``min_matches`` positions contain one of them."""
    if min_matches == 1:
        return [(position,) for position in range(8)]
    groups = np.array_split(np.arange(8), min_matches - 1)
    return [pair for group in groups for pair in combinations(group.tolist(), 2)]


def _assign_tiles(
    fingerprints: DataFrame, shard_positions: list[tuple[int, ...]]
) -> DataFrame:
    """Assign fingerprints to tiles. A ``tile`` packs a shard id and two block ids, 21 bits each."""

    def shard_id(index: int, positions: tuple[int, ...]) -> Column:
        key_bytes = [
            F.shiftright("fingerprint", 8 * pos).bitwiseAND(255) for pos in positions
        ]
        return (index << 16) + sum(byte * 256**i for i, byte in enumerate(key_bytes))

    shards = F.array(*(shard_id(*item) for item in enumerate(shard_positions)))
    entries = fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
    # Safe to broadcast: there are at most 65,536 shards for each set of positions.
    large_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / BLOCK_FINGERPRINTS).alias("blocks"))
        .where("blocks > 1")
    )
    return (
        entries.join(F.broadcast(large_shards), "shard", "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS own",
            "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
        )
        .selectExpr(
            "(shard << 42) | (least(own, other) << 21) | greatest(own, other) AS tile",
            "fingerprint",
        )
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (tile, fingerprint) rows so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_tile_components(
    tile_ids: np.ndarray,
    values: np.ndarray,
    indexed_bytes: np.ndarray,
    min_matches: int,
    max_distance: int,
) -> np.ndarray:
    """Map each entry to the first entry of its connected component within its tile.

    ``indexed_bytes`` holds the bytes outside the shard key, of which a candidate pair must share
    at least ``min_matches``. Entries that are already connected are not compared, which skips
    most pairs in a large cluster of near-duplicates.
    """
    if min_matches == 0:
        indexed_bytes = np.zeros((len(tile_ids), 1), np.uint8)
        min_matches = 1
    posting_keys = (
        np.unique(tile_ids, return_inverse=True)[1][:, None] * 256 + indexed_bytes
    )
    roots, pending = np.arange(len(tile_ids)), np.arange(len(tile_ids))
    while len(pending):
        pending = pending[np.argsort(roots[pending], kind="stable")]
        postings = [
            _candidate_posting_ranges(column, roots[pending])
            for column in posting_keys[pending].T
        ]
        probes = next(
            slices_by_size(sum(sizes for _, _, sizes in postings), TALLIES_AT_ONCE)
        )
        collisions = [
            np.repeat(pending[probes] << 32, sizes[probes])
            | pending[entries[ranges(starts[probes], sizes[probes])]]
            for entries, starts, sizes in postings
        ]
        pairs, match_counts = np.unique(np.concatenate(collisions), return_counts=True)
        a, b = np.divmod(pairs[match_counts >= min_matches], 1 << 32)
        is_close = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        roots, pending = (
            _union_sets(roots, a[is_close], b[is_close]),
            pending[probes.stop :],
        )
    return roots


def _candidate_posting_ranges(
    posting_keys: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entries sorted by posting key, and the start and size of each candidate range.

    An entry's candidates are the entries in the same posting list that have a larger root.
    """
    entries = np.argsort(posting_keys, kind="stable")

    def find_run_ends(*keys: np.ndarray) -> np.ndarray:
        bounds = np.append(run_starts(*(key[entries] for key in keys)), len(entries))
        ends = np.empty_like(entries)
        ends[entries] = np.repeat(bounds[1:], np.diff(bounds))
        return ends

    starts = find_run_ends(posting_keys, roots)
    return entries, starts, find_run_ends(posting_keys) - starts


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``(a, b)`` pair. A set's root is its smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
