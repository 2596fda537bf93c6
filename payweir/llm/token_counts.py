"""Count tokens, skipping BPE merges for words known to be a single token.

A string in the vocabulary is not necessarily one token, since the merges may never produce it.
Before the corpus is read, each entry is therefore encoded on its own to find those that yield a
single token. Pre-tokens in that set count as 1 each; the rest are deduplicated and then encoded.
The corpus is read once and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import segment_sums, text_slices
from payweir.llm.rows import valid_utf8_text, text_or_empty
from payweir.llm.vocabularies import SLICE_BYTES, Vocabulary


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each ``text``, keeping all rows and columns.

    Counts match the tokenizer library's, without added BOS or EOS tokens. Both values are 0 for
    null and empty texts, and very long texts are not truncated. Invalid UTF-8 is tokenized as
    replacement characters. Rows are processed independently, so nulls in other columns, ties and
    duplicates have no effect. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten. Empty
    input produces empty output.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(vocabulary)}
    )


def token_count(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Return the token count as a column expression, e.g. for ``tokens`` when mixing sources."""
    single_tokens = find_single_token_strings(vocabulary)

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = text_slices(texts, limit=SLICE_BYTES)
            yield pa.array(
                np.concatenate(
                    [counts(chunk, vocabulary, single_tokens) for chunk in chunks]
                )
            )

    text = F.nullif(valid_utf8_text(column), F.lit(""))
    return n_tokens(F.coalesce(F.concat(F.lit(vocabulary.prefix), text), F.lit("")))


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that are verified to encode to a single token."""
    # An entry with a partial UTF-8 character is never a pre-token and decodes to another string.
    texts = {
        token_bytes.decode(errors="replace")
        for token_bytes in vocabulary.spellings.to_pylist()
    }
    entries = pa.array(sorted(texts), pa.large_string())
    return entries.filter(pc.equal(vocabulary.merge(entries).value_lengths(), 1))


def counts(
    texts: pa.Array, vocabulary: Vocabulary, single_tokens: pa.Array
) -> np.ndarray:
    """Return the number of tokens in each text. Texts must be non-null."""
    segments = texts
    offsets = np.arange(len(texts) + 1)
    for special_token in vocabulary.specials:
        splits = pc.split_pattern(segments, special_token)
        segments = splits.values
        offsets = splits.offsets.to_numpy()[offsets]
    pre_tokens = vocabulary.pre_tokens(segments)
    distinct = pre_tokens.values.dictionary_encode()
    to_merge = np.flatnonzero(pc.invert(pc.is_in(distinct.dictionary, single_tokens)))
    token_counts = np.ones(len(distinct.dictionary), np.int64)
    token_counts[to_merge] = vocabulary.merge(
        distinct.dictionary.take(to_merge)
    ).value_lengths()
    non_special_counts = segment_sums(
        token_counts[distinct.indices.to_numpy()],
        pre_tokens.offsets.to_numpy()[offsets],
    )
    return non_special_counts + np.diff(offsets) - 1
