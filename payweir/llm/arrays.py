"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Process texts in slices small enough for their temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed in a loop.
_LONG_WORD_BYTES = 32

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return shifts + np.arange(len(shifts))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. Oversized items get their own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        stop_at_limit = np.searchsorted(
            cumulative_sizes, cumulative_sizes[start] - sizes[start] + limit, "right"
        )
        stop = max(start + 1, int(stop_at_limit))
        yield slice(start, stop)
        start = stop


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def text_slices(
    texts: pa.Array, row_bytes: int = 1, limit: int = 0
) -> Iterator[pa.Array]:
    """Split non-null texts into slices of about ``limit`` bytes (``SLICE_BYTES`` by default).

    Each row counts as its byte length plus ``row_bytes`` of overhead.
    """
    sizes = pc.binary_length(texts).to_numpy() + row_bytes
    return (texts[chunk] for chunk in slices_by_size(sizes, limit or SLICE_BYTES))


def get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the zero-copy data buffer and the offsets for an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def single_row_table(**fields: pa.Scalar | pa.Array | np.ndarray) -> pa.Table:
    """Build a single-row table, storing arrays as list columns."""

    def to_column(value: pa.Scalar | pa.Array | np.ndarray) -> pa.Array:
        if isinstance(value, pa.Scalar):
            return pa.repeat(value, 1)
        return pa.ListArray.from_arrays([0, len(value)], value)

    return pa.table({name: to_column(value) for name, value in fields.items()})


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the 8-byte window at each offset as a little-endian uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def normalise_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Lowercase non-null texts and return their concatenated bytes and offsets.

    Each text is padded with a space on both sides. Runs of non-ASCII punctuation, symbols and
    whitespace are replaced with an ASCII space.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    parts = [b" %b " % text for text in normalised.cast(pa.large_binary()).to_pylist()]
    return b"".join(parts), np.cumsum([0, *map(len, parts)])


class TokenizedTexts(NamedTuple):
    """The lowercase alphanumeric words in a batch of texts, stored as byte ranges of ``data``.

    The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spelled(self, first: int, stop: int) -> list[bytes]:
        bounds = zip(self.starts[first:stop].tolist(), self.ends[first:stop].tolist())
        return [self.data[start:end] for start, end in bounds]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        chunks = sliding_uint64(self.data)
        starts = self.starts
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        hashes = mix_hash(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                chunks[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix_hash(hashes[pending] + mix_hash(chunk))
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxh64_intdigest(self.data[starts[i] : starts[i] + lengths[i]])
        return hashes


def split_words(texts: pa.Array) -> TokenizedTexts:
    data, text_offsets = normalise_texts(texts)
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))
