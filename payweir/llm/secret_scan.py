"""Secret detection based on known credential formats and high-entropy strings.

Each long contiguous string is evaluated against the narrowest character class that contains it. A
sliding window incrementally updates the character counts and their entropy. The string is flagged
as a secret if any window reaches the class's threshold and the string does not match the
allow-list. Everything runs as Spark SQL on each row, without a shuffle.
"""

import math
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm import spans
from payweir.llm.rows import text_or_empty, with_text
from payweir.llm.spans import let

HIGH_ENTROPY = "entropy"
MIN_ASSIGNED_CHARS = 8

KNOWN_FORMATS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold.

    Nearly all random strings over ``alphabet`` reach ``min_bits`` within ``window`` characters.
    """

    alphabet: str
    window: int
    min_bits: float


# Ordered from the smallest alphabet to the largest.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=24, min_bits=3.0),
    CharacterClass(digits + ascii_uppercase, window=24, min_bits=3.6),
    CharacterClass(digits + ascii_letters + "+/_-", window=24, min_bits=3.95),
)

# Common false positives: strings that may have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-]|[0-9]{1,4}+(?=[/_-]|$))++$",  # words, camel case, slugs, paths
    r"^[A-Z/_-]++$",  # uppercase words
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity checksums
    r"(?i)example|sample|dummy|placeholder|x{6}|abcdefgh|01234567",  # placeholders and alphabets
)


def find_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and redacted ``text``.

    Spans are sorted by start offset and then in ``KNOWN_FORMATS`` order, with 'entropy' last.
    Different kinds may overlap. The allow-list holds Java regexes and only suppresses 'entropy'
    findings.

    Null and empty texts have no spans and are unchanged. Long texts are scanned in full. Null ids
    and duplicate rows are preserved. Other columns are ignored, and empty input produces empty
    output.
    """
    secret_spans = _find_secret_spans(text_or_empty(), char_classes, allow_list)
    return documents.select("doc_id", secret_spans.alias("spans"), "text").withColumn(
        "text", spans.redact_spans(F.col("text"), F.col("spans"))
    )


def redact_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Redact as in :func:`find_secrets`, keeping all rows and columns and updating ``n_chars``."""

    def redact_row(secret_spans: Column) -> Column:
        row = F.col("row")
        redacted_text = spans.redact_spans(row.text, secret_spans)
        redacted_row = spans.let(
            redacted_text, lambda text: with_text(row, text, documents.schema)
        )
        return F.when(F.size(secret_spans) > 0, redacted_row).otherwise(row)

    row = spans.let(
        _find_secret_spans(text_or_empty("row.text"), char_classes, allow_list),
        redact_row,
    )
    return documents.select(F.struct("*").alias("row")).select(F.inline(F.array(row)))


def _find_secret_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    spans_by_kind = {
        kind: spans.matches(text, pattern, kind, rank)
        for rank, (kind, pattern) in enumerate(KNOWN_FORMATS.items())
    }
    spans_by_kind["assign"] = F.filter(
        spans_by_kind["assign"], lambda span: _has_min_assigned_length(span.value)
    )

    min_window = min(char_class.window for char_class in char_classes)
    candidate_regex = (
        f"{_char_class_regex(char_classes[-1].alphabet)}{{{min_window},}}+"
    )
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    spans_by_kind[HIGH_ENTROPY] = F.filter(
        spans.matches(text, candidate_regex, HIGH_ENTROPY, len(KNOWN_FORMATS)),
        lambda span: F.when(
            ~span.value.rlike(allow_regex), _is_high_entropy(span.value, char_classes)
        ),
    )
    return spans.select_span_fields(F.sort_array(F.concat(*spans_by_kind.values())))


def max_window_entropy(
    value: Column, alphabet: str, window: int, early_stop_bits: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy in bits over a sliding ``window``, or null if too short.

    The entropy is ``log2(window) - sum(count * log2(count)) / window``. Each step changes two
    counts, and so two terms of that sum. Counting stops at the first window that reaches
    ``early_stop_bits``, which skips most of the work on long encoded blobs.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def to_entropy(total: Column) -> Column:
        return math.log2(window) - total / window

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            def update_state(entering: Column, leaving: Column) -> Column:
                leaving_count = F.get(acc.counts, leaving) - 1
                entering_count = F.when(entering == leaving, leaving_count).otherwise(
                    acc.counts[entering]
                )
                total = (
                    acc.total
                    + term_deltas[entering_count]
                    - F.coalesce(F.get(term_deltas, leaving_count), F.lit(0.0))
                )
                counts = F.transform(
                    acc.counts,
                    lambda count, code: F.when(code == entering, entering_count + 1)
                    .when(code == leaving, leaving_count)
                    .otherwise(count),
                )
                return make_state(
                    counts, total, F.when(i >= window - 1, F.least(acc.least, total))
                )

            leaving_code = F.get(codes, i - window)
            next_state = let(
                codes[i],
                lambda entering: let(
                    leaving_code, lambda code: update_state(entering, code)
                ),
            )
            return F.when(to_entropy(acc.least) >= early_stop_bits, acc).otherwise(
                next_state
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            F.transform(codes, lambda _, i: i), initial_state, advance_window
        ).least

    characters = F.regexp_extract_all(value, F.lit(_char_class_regex(alphabet)), 0)
    codes = F.transform(
        characters, lambda character: F.instr(F.lit(alphabet), character) - 1
    )
    return to_entropy(let(codes, scan_windows))


def _has_min_assigned_length(assignment: Column) -> Column:
    return (
        F.length(F.regexp_extract(assignment, KNOWN_FORMATS["assign"], 2))
        >= MIN_ASSIGNED_CHARS
    )


def _is_high_entropy(value: Column, char_classes: Sequence[CharacterClass]) -> Column:
    result = F.lit(False)
    for alphabet, window, min_bits in reversed(char_classes):
        meets_threshold = (
            max_window_entropy(value, alphabet, window, min_bits) >= min_bits
        )
        result = F.when(
            value.rlike(f"^{_char_class_regex(alphabet)}++$"), meets_threshold
        ).otherwise(result)
    return result


def _char_class_regex(alphabet: str) -> str:
    return rf"[\Q{alphabet}\E]"
