"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit is predicted by a linear classifier over hashed byte
n-grams (Dietterich and Bakiri, 1995). A text is assigned the codeword with the lowest loss, with
each bit weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
The classifiers are fitted on a bounded sample; prediction is one pass without a shuffle.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm.arrays import SLICE_BYTES, normalise_texts, text_slices
from payweir.llm.linear import fit_logistic
from payweir.llm.rows import sample_training_rows, valid_utf8_text

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)

_REGULARISATION = 0.02
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_KNUTH_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """A +1/-1 codeword and bit weights for each language, and n-gram coefficients for each bit."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    coefficients: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Decode the classifiers' margins into a probability for each language."""
        pos_weights, neg_weights = (
            self.bit_weights * (self.codewords == sign) for sign in (1, -1)
        )
        loss = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Codewords differ in half their bits, so twice the difference in mean loss is the log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    max_texts: int = 2_000,
    feature_bits: int = 12,
    max_languages: int = 1024,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_texts`` distinct rows.

    The limit is split evenly across languages. Rows with no language or no letters are ignored.
    Increase ``max_texts`` and ``feature_bits`` for more than a few dozen languages; fitting takes
    ``8 * max_texts`` bytes of memory for each of the ``2 ** feature_bits`` features.

    If there are more labels than ``max_languages`` or ``max_texts``, only the most frequent are
    kept, and labels tied across the cutoff are all dropped. This favours real languages over
    spurious labels.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Also train on a short excerpt of each text, since short texts are hardest to classify.
            excerpts = pa.array(
                map(
                    _sample_excerpt,
                    batch["text"].to_pylist(),
                    batch["draw"].to_pylist(),
                )
            )
            for part, texts in enumerate((batch["text"], excerpts)):
                # Feature rows are sparse with few distinct values, so compress them for transfer.
                rows = [
                    zlib.compress(row, 1)
                    for chunk in _extract_features(texts, feature_bits)
                    for row in chunk
                ]
                labels = batch.select(["lang", "draw"]).append_column(
                    "part", [part] * len(batch)
                )
                yield labels.append_column("features", rows)

    sample = (
        _balanced_sample(labelled_df, max_texts, min(max_languages, max_texts))
        .mapInArrow(featurize, "lang string, draw bigint, part bigint, features binary")
        .toArrow()
    )
    if not len(sample):
        return LanguageModel(
            [UNDETERMINED], *np.ones((2, 1, 1)), np.zeros((1 << feature_bits, 1))
        )
    order = pc.sort_indices(
        sample, [(name, "ascending") for name in ("lang", "draw", "part")]
    )
    features = np.empty((len(sample), 1 << feature_bits), np.float32)
    for row, position in zip(features, order.to_pylist()):
        row[:] = np.frombuffer(
            zlib.decompress(sample["features"][position].as_py()), np.float32
        )
    languages, language_ids, counts = np.unique(
        sample["lang"].take(order).to_numpy(), return_inverse=True, return_counts=True
    )
    codebook = codewords(len(languages))
    target_bits = codebook[language_ids] > 0
    coefficients = fit_logistic(
        lambda weights: features @ weights.astype(np.float32),
        lambda residuals: (residuals.T.astype(np.float32) @ features).T,
        target_bits,
        (counts.mean() / counts)[language_ids, None],
        _REGULARISATION,
    ).astype(np.float32)
    is_correct = (features @ coefficients > 0) == target_bits
    accuracy = np.add.reduceat(is_correct, np.cumsum(counts) - counts, dtype=float) + 1
    bit_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), codebook, bit_weights, coefficients)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` flag.

    A text is ambiguous if the top two language probabilities differ by less than ``min_margin``.
    Ties are broken alphabetically. A text that is null or has no letters is 'und' and ambiguous,
    with score 0. A model fitted on no data labels all other texts 'und' too, but not ambiguous.
    Very long texts are not truncated. Null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    prediction = _predict_language(valid_utf8_text(), model, min_margin)
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop rows that :func:`identify_languages` flags as ambiguous, preserving all columns."""
    return documents.where(
        ~_predict_language(valid_utf8_text(), model, min_margin).ambiguous
    )


def codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language; any two differ in at least half their bits.

    Uses an exhaustive code for up to six languages, and rows of a Hadamard matrix otherwise.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        bits = splits >> np.arange(n_languages)[:, None] & 1
    else:
        columns = np.arange(1, 1 << (n_languages - 1).bit_length())
        bits = np.bitwise_count(np.arange(n_languages)[:, None] & columns) & 1
    return 2 * bits.astype(int) - 1


def _balanced_sample(
    labelled_df: DataFrame, max_texts: int, max_languages: int
) -> DataFrame:
    rows = labelled_df.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    label_counts = (
        rows.where("lang IS NOT NULL").groupBy("lang").count().orderBy(F.desc("count"))
    )
    top_labels = label_counts.take(max_languages + 1)
    cutoff_count = top_labels[-1]["count"] if len(top_labels) > max_languages else 0
    languages = [lang for lang, count in top_labels if count > cutoff_count]
    valid_df = rows.where(F.col("lang").isin(languages) & F.col("text").rlike(r"\p{L}"))
    return sample_training_rows(
        valid_df, max_texts // max(len(languages), 1), "text", per=["lang"]
    )


def _sample_excerpt(text: str, draw: int) -> str:
    words = text.split()
    length = 1 + draw % 12
    start = draw // 12 % max(len(words) - length, 1)
    return " ".join(words[start : start + length])


def _extract_features(texts: pa.Array, feature_bits: int) -> Iterator[np.ndarray]:
    """Yield the square roots of each text's hashed n-gram frequencies, in batches."""
    for chunk in text_slices(texts, row_bytes=1 << feature_bits >> 3):
        data, offsets = normalise_texts(chunk)
        letters = data.translate(_LETTERS_ONLY) + b"    "
        counts = 0
        for start in range(0, len(data), SLICE_BYTES):
            sizes = np.diff(offsets.clip(start, start + SLICE_BYTES))
            counts += _count_ngrams(
                letters[start : start + SLICE_BYTES + 4], sizes, feature_bits
            )
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_ngrams(letters: bytes, sizes: np.ndarray, feature_bits: int) -> np.ndarray:
    """Count the hashed n-grams starting in each contiguous segment of the given ``sizes``.

    ``letters`` must include four bytes of lookahead after the last segment.
    """
    n_bytes = len(letters) - 4
    four_grams = np.ndarray(n_bytes, "<u4", letters, strides=(1,)).copy()
    # Exclude n-grams containing two consecutive spaces, so that none crosses a text boundary.
    is_valid_pair = np.ndarray(n_bytes + 3, "<u2", letters, strides=(1,)) != 0x2020
    row_offsets = np.repeat(
        np.arange(len(sizes), dtype=np.uint32) << feature_bits, sizes
    )
    counts = np.zeros(len(sizes) << feature_bits, np.float32)
    for size in NGRAM_BYTES:
        is_valid_ngram = np.all(
            [is_valid_pair[i : i + n_bytes] for i in range(size - 1)], axis=0
        )
        buckets = (
            four_grams & (1 << 8 * size) - 1
        ) * _KNUTH_MULTIPLIER >> 32 - feature_bits
        counts += np.bincount(
            (row_offsets + buckets)[is_valid_ngram], minlength=len(counts)
        )
    return counts.reshape(len(sizes), -1)


def _predict_language(text: Column, model: LanguageModel, min_margin: float) -> Column:
    languages = np.array(model.languages, object)
    feature_bits = len(model.coefficients).bit_length() - 1

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        margins = np.vstack(
            [
                chunk @ model.coefficients
                for chunk in _extract_features(texts, feature_bits)
            ]
        )
        probabilities = model.probabilities(margins.astype(float))
        sorted_probs = np.sort(np.pad(probabilities, ((0, 0), (1, 0))))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        lang_pred = np.where(
            has_letter, languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(lang_pred == UNDETERMINED, 0.0, sorted_probs[:, -1])
        ambiguous = ~has_letter | (
            sorted_probs[:, -1] - sorted_probs[:, -2] < min_margin
        )
        columns = [pa.array(lang_pred, pa.string()), score, ambiguous]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    return predict_batch(text)
