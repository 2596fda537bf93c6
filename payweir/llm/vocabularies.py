"""Pretrained BPE tokenizers, split into separate pre-tokenization and merge steps.

Tokens never cross a pre-token boundary, so a task only needs to merge each distinct pre-token once.
Merging is delegated to the tokenizer's own library. Tokenizer files are read once on the driver and
broadcast; their size does not depend on the corpus.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from payweir.llm.arrays import slices_by_size, get_buffer_and_offsets

# Texts are tokenized in slices of this size. Larger slices contain more duplicate pre-tokens.
SLICE_BYTES = 2 << 20
# Size limit for the per-task cache of pre-tokens and their token ids.
CACHE_BYTES = 24 << 20
_MERGED_BYTES = 1 << 16

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that byte-level BPE splits into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# The symbol SentencePiece uses for a space.
_SPACE_MARKER = "\u2581"
# Protobuf for "normalizer_spec { add_dummy_prefix: false }", appended to a model as an override.
_WITHOUT_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(ABC):
    """Base class for tokenizer vocabularies. ``spellings`` maps each token id to its bytes.

    ``specials`` are the special tokens, which the library always encodes as a single token.
    ``prefix`` is the string it prepends to non-empty text.
    """

    spellings: pa.Array
    specials: Sequence[str] = ()
    prefix = ""
    _known = pa.array([], pa.large_string())
    _known_ids = pa.array([], pa.list_(pa.int32()))

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens, without applying ``prefix`` or ``specials``."""
        data, offsets = get_buffer_and_offsets(texts)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        is_text_start = np.zeros(len(char_offsets) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        boundaries = np.append(
            char_offsets[self._starts(code_points, is_text_start)[:-1]], len(data)
        )
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, offsets), pre_tokens
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token."""
        batch_slices = slices_by_size(
            pc.binary_length(pre_tokens).to_numpy(), _MERGED_BYTES
        )
        # Convert via NumPy to avoid creating an Arrow scalar for each string.
        merged = [
            self._merge(np.asarray(pre_tokens[batch_slice]).tolist())
            for batch_slice in batch_slices
        ]
        return pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text's :meth:`pre_tokens`."""
        pre_tokens = self.pre_tokens(texts)
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        dict_encoded = pre_tokens.values.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def _remember(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pre-tokens, and return the cache index of every input."""
        # The cache is much larger, so build the hash table on the input and probe with the cache.
        input_indices = pc.index_in(self._known, distinct_pre_tokens)
        cache_indices = np.full(len(distinct_pre_tokens), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = distinct_pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, self.merge(cache_misses)])
        self._known = pa.concat_arrays([self._known, cache_misses])
        return cache_indices

    @abstractmethod
    def _starts(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts. Like ``is_text_start``, it has an end sentinel."""

    @abstractmethod
    def _merge(self, pre_tokens: list[str]) -> pa.ListArray: ...


class ByteLevelVocabulary(Vocabulary):
    """Byte-level BPE vocabulary from a ``tokenizers`` file with the default pre-tokenizer regex."""

    def __init__(self, spark: SparkSession, content: bytes):
        config = json.loads(content)
        tokenizer = Tokenizer.from_buffer(content)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = config["added_tokens"]
        is_standard = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_match_options = any(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word")
        )
        if (
            not is_standard
            or has_match_options
            or config["normalizer"]
            or config["model"]["type"] != "BPE"
        ):
            raise ValueError("Only byte-level BPE without a normalizer is supported.")
        self.specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        tokens = map(tokenizer.model.id_to_token, range(tokenizer.get_vocab_size()))
        alphabet = _byte_alphabet()
        token_bytes = [
            (token or "").translate(alphabet).encode("latin-1") for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        merger = Tokenizer(tokenizer.model)
        merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger = spark.sparkContext.broadcast(merger)
        self._classes: dict[int, int] = {}

    def _starts(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        class_changes = classes[1:] != classes[:-1]
        starts = is_text_start.copy()
        # Split off the last character of a whitespace run that precedes other text. If it is a
        # plain space, it becomes the prefix of the next pre-token.
        starts[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        starts[:-2] |= class_changes & is_space[:-1] & ~is_text_start[1:-1]
        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        return starts

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        counts = np.bincount(code_points)
        classes = np.zeros(len(counts), np.uint8)
        for code_point in np.flatnonzero(counts).tolist():
            if code_point not in self._classes:
                self._classes[code_point] = _classify_character(chr(code_point))
            classes[code_point] = self._classes[code_point]
        return classes[code_points]

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        encoding = self._merger.value.encode(pre_tokens, is_pretokenized=True)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(pre_tokens) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.int32())
        )


class SentencePieceVocabulary(Vocabulary):
    """SentencePiece vocabulary with identity normalization and no pieces that span words."""

    prefix = " "

    def __init__(self, spark: SparkSession, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(len(model))))
        crosses_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        sample = " ﬁ  A\t"
        if crosses_words or model.normalize(sample) != f" {sample}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                "Only SentencePiece models that keep words as they are are supported."
            )
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(_SPACE_MARKER, " ")
            )
            for i, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        merger = SentencePieceProcessor(model_proto=content + _WITHOUT_PREFIX)
        self._merger = spark.sparkContext.broadcast(merger)

    def _starts(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        is_space = (code_points == ord(" ")) | (code_points == ord(_SPACE_MARKER))
        starts = is_text_start.copy()
        starts[1:-1] |= is_space[1:] & ~is_space[:-1]
        return starts

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        return pa.array(
            self._merger.value.encode(pre_tokens, num_threads=1), pa.list_(pa.int32())
        )


def load_vocabulary(
    spark: SparkSession, file: str, folder: str | None = None
) -> Vocabulary:
    """Load a ``.json`` or ``.model`` file. Relative paths use ``folder`` or ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    class_by_suffix = {".json": ByteLevelVocabulary, ".model": SentencePieceVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"{path} is neither a tokenizers file nor a SentencePiece model."
        )
    return class_by_suffix[path.suffix](spark, path.read_bytes())


def _classify_character(character: str) -> int:
    """Classify a character via the pre-tokenizer, as its Unicode data may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "0", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, c in examples.items()
            if len(pre_tokenize(c + character)) == 1
        ),
        _SPACE,
    )


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level BPE code points from 256 upwards back to the space and non-printable bytes."""
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(zip(count(256), remapped_bytes))
