"""Extract hashed words and word stems as terms, and select the terms that predict a label."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import mix_hash, run_starts, split_words, text_slices

STEM_BYTES = (4, 5, 6)
MIN_SUPPORT = 2
MAX_FORMS = 4

# A term and a text's row index within its slice are packed into a single sort key.
_ROW_BITS = 20
_FILTER_BITS = 20


def words_to_terms(words: Sequence[str]) -> np.ndarray:
    """Hash whole words into terms."""
    return _hashes_to_terms(split_words(pa.array(words, pa.string())).hashes())


class Uses(NamedTuple):
    """Term occurrences as parallel arrays, with one entry per (text, distinct word, term).

    ``counts`` is the word's frequency in the text. Unlike the other fields, ``lengths`` has one
    entry per text: its word count.
    """

    rows: np.ndarray
    terms: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def where(self, selection: np.ndarray) -> "Uses":
        return Uses(*(column[selection] for column in self[:-1]), self.lengths)

    def distinct(self, keys: np.ndarray) -> tuple["Uses", np.ndarray]:
        """Return one entry per (key, text), sorted in that order, and the size of each group."""
        order = np.lexsort((self.rows, keys))
        group_starts = run_starts(keys[order], self.rows[order])
        return self.where(order[group_starts]), np.diff(group_starts, append=len(order))


def find_term_occurrences(
    texts: pa.Array, target_terms: np.ndarray | None = None
) -> Uses:
    """Return the term occurrences in an array of non-null texts.

    If ``target_terms`` is given, only those terms are returned, each identified by its index in
    that array. The target terms must be distinct.
    """
    prefilter = np.full(1 << _FILTER_BITS, target_terms is None)
    if target_terms is not None:
        prefilter[target_terms & len(prefilter) - 1] = True
    results = [np.empty((4, 0), np.int64)]
    lengths = np.empty(len(texts), np.int64)
    row_offset = 0
    for chunk in text_slices(texts):
        words = split_words(chunk)
        word_terms = _hashes_to_terms(words.hashes())
        for stem_bytes in (0, *STEM_BYTES):
            terms = (
                _hashes_to_terms(words.hashes(stem_bytes) + np.uint64(stem_bytes))
                if stem_bytes
                else word_terms
            )
            indices = np.flatnonzero(prefilter.take(terms & len(prefilter) - 1))
            indices = indices[words.ends[indices] - words.starts[indices] >= stem_bytes]
            keys = (
                word_terms[indices] << _ROW_BITS
                | np.searchsorted(words.offsets, indices, "right") - 1
            )
            unique_keys, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            word_ids, rows = np.divmod(unique_keys, 1 << _ROW_BITS)
            results.append(
                np.array(
                    [rows + row_offset, terms[indices[first_indices]], word_ids, counts]
                )
            )
        lengths[row_offset : row_offset + len(chunk)] = np.diff(words.offsets)
        row_offset += len(chunk)
    occurrences = Uses(*np.hstack(results), lengths)
    if target_terms is None:
        return occurrences
    order = np.argsort(target_terms)
    positions = order.take(
        np.searchsorted(target_terms, occurrences.terms, sorter=order), mode="clip"
    )
    return occurrences._replace(terms=positions).where(
        target_terms[positions] == occurrences.terms
    )


def select_predictive_terms(
    examples: DataFrame, min_precision: float, limit: int
) -> tuple[np.ndarray, ...]:
    """Return the terms most predictive of a high ``label`` and their strengths, strongest first.

    A single occurrence of a term may be incidental, but several words with the same stem rarely
    are. Each text is therefore weighted by the square of its number of distinct word forms for the
    term, counting at most ``MAX_FORMS``. A term qualifies if the weighted mean label of its texts
    is at least ``min_precision``. Its strength is the weighted sum of those labels.
    """

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in text_slices(batch["text"]):
                occurrences = find_term_occurrences(chunk)
                occurrences, n_forms = occurrences.distinct(occurrences.terms)
                scaled_labels = _to_fixed_point(labels[occurrences.rows])
                labels = labels[len(chunk) :]
                weights = np.minimum(n_forms, MAX_FORMS) ** 2
                term_starts = run_starts(occurrences.terms)
                yield pa.record_batch(
                    {
                        "term": occurrences.terms[term_starts],
                        "weight": np.add.reduceat(weights, term_starts),
                        "support": np.add.reduceat(scaled_labels, term_starts),
                        "strength": np.add.reduceat(
                            scaled_labels * weights, term_starts
                        ),
                    }
                )

    term_stats = (
        examples.mapInArrow(
            compute_term_stats,
            "term bigint, weight bigint, support bigint, strength bigint",
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "support", "strength")))
        .where(F.round(F.col("support") / 1000) >= MIN_SUPPORT)
        .where(F.col("strength") / 1000 >= min_precision * F.col("weight"))
    )
    top_terms = term_stats.orderBy(F.desc("strength"), "term").limit(limit).toArrow()
    return top_terms["term"].to_numpy(), top_terms["strength"].to_numpy() / 1000


def induce_lexicon(
    examples: DataFrame,
    min_precision: float = 0.7,
    max_candidates: int = 50_000,
    top_k: int = 4,
) -> np.ndarray:
    """Return the terms that best explain the positive examples (``label`` = 1), strongest first.

    Many rare words occur in a few positive examples by chance. To filter them out, each example
    votes for at most ``top_k`` of its strongest terms from :func:`select_predictive_terms`, and a
    term needs at least ``MIN_SUPPORT`` votes.
    """
    terms, strengths = select_predictive_terms(examples, min_precision, max_candidates)

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = find_term_occurrences(batch["text"], terms)
            rows, ranks = np.unique([occurrences.rows, occurrences.terms], axis=1)
            top_indices = np.searchsorted(rows, rows)
            is_strong = 2 * strengths[ranks] >= strengths[ranks[top_indices]]
            is_top_k = np.arange(len(rows)) - top_indices < top_k
            yield pa.record_batch({"rank": ranks[is_strong & is_top_k]})

    votes = examples.where("label = 1").mapInArrow(emit_votes, "rank bigint")
    selected = votes.groupBy("rank").count().where(F.col("count") >= MIN_SUPPORT)
    return terms[np.sort(selected.toArrow()["rank"].to_numpy())]


def _hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (mix_hash(hashes) >> np.uint64(_ROW_BITS + 1)).view(np.int64)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert to fixed-point integers so that sums do not depend on aggregation order."""
    return np.rint(values * 1000).astype(np.int64)
