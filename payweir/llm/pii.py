"""PII detection that uses validated formats as seeds and bootstraps more identifiers from context.

Email addresses, IP addresses, card numbers and phone numbers are detected by format. These seeds
and all other candidate identifiers form a bipartite graph with their context patterns. A pattern's
reliability depends on how often its instances are PII, both outright and relative to other
patterns. An instance's confidence is that of its best pattern. Scores are iterated over the
corpus, so discovered identifiers provide evidence for further patterns (after Agichtein and
Gravano, 2000, and Pantel and Pennacchiotti, 2006).

A string's shape also acts as a pattern, scored by the fraction of seeds of one kind that share it.
This catches mistyped card numbers formatted like valid ones. Everything runs as Spark SQL.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm import spans
from payweir.llm.rows import document_key, pack_rows, text_or_empty, with_text
from payweir.llm.spans import let, prefix_scan
from payweir.primitives.joins import lookup
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import materialize

DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Seven or more digits in groups, or a token of six or more characters with an @ or four digits.
# A digit run consumes the rest of its last token, so the match never fails and restarts.
_IDENTIFIER_REGEX = (
    r"(?<![\w@-])(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+[\w@-]*+"
    r"|(?=[\w@-]{6})(?=[\w-]*?(?:@\w|[0-9]{4}))[\w@-]++)"
)
# Every seed and candidate identifier contains a match for this regex.
_PREFILTER_REGEX = r"[@+0-9](?:(?<=@)|(?<=\+)[0-9]|(?<=[0-9])(?:[ ().-]{0,2}[0-9]){3})"

# Pseudocounts that prevent overconfidence on rare patterns and small corpora.
_PATTERN_SMOOTHING = 2
_CONTRAST_SMOOTHING = 10
_CORPUS_SMOOTHING = 100
_CONVERGENCE_TOLERANCE = 1e-4

# A pattern's form is 'b _', 'a b _' or 'b _ c'. A mention has at most one pattern of each form.
_FORM_EXPR = "regexp_replace(pattern, '[^ _]+', 'w') AS form"
_FORM_TOTALS_SCHEMA = "form string, all_personal double, all_unknown double"


class BootstrapConfig(NamedTuple):
    """Settings for bootstrapping identifiers from context patterns.

    ``min_reliability``: minimum pattern score, where 0.5 is chance level and 1 is always correct.
    ``unknown_weight``: how much an unlabelled instance counts against its patterns. It is below 1
    because the unlabelled instances include the identifiers yet to be discovered.
    """

    min_reliability: float = 0.65
    iterations: int = 3
    unknown_weight: float = 0.25


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by kind.

    Kinds are ordered as in ``SEED_FORMATS``, followed by 'identifier'. Seeds of different kinds may
    overlap. Identifiers never overlap a seed and are flagged at every occurrence.

    Null and empty texts have no spans. Long texts are scanned in full in near-linear time. Null
    ids are preserved. Duplicate rows are all returned but add no evidence. Other columns are
    ignored, and empty input produces empty output.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), config)
    return annotated.select("row.doc_id", "spans")


def redact_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved, and texts without PII, including nulls, are unchanged. If
    present, ``n_chars`` is updated to match the redacted text.
    """
    text = F.col("row.text")
    has_pii = F.size("spans") > 0
    # Redact twice: a number adjacent to another may only pass validation once that one is removed.
    redacted_text = let(
        spans.redact_spans(text, F.col("spans")),
        lambda first_pass: spans.redact_spans(first_pass, _find_seed_spans(first_pass)),
    )
    redacted_row = let(
        redacted_text,
        lambda new_text: with_text(F.col("row"), new_text, documents.schema),
    )
    row = F.when(has_pii, redacted_row).otherwise(F.col("row"))
    return _with_spans(documents, config).select(F.inline(F.array(row)))


def discover_identifiers(instances: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``value`` and ``confidence`` of instances matched by reliable patterns.

    ``instances`` must be materialized, with ``value``, ``kind`` and context ``patterns`` columns.
    """
    is_seed = (F.col("kind") != DISCOVERED_KIND).alias("is_seed")
    edges = instances.select("value", is_seed, F.explode("patterns").alias("pattern"))
    graph = materialize(edges.distinct())
    discovered = shape_matches = materialize(_find_shape_matches(instances, config))
    # Decimal sums are order-independent, so results are deterministic at the threshold.
    pii_score = F.expr("cast(if(is_seed, 1, coalesce(confidence, 0)) AS decimal(7, 6))")
    previous_total = -1.0
    for _ in range(config.iterations):
        pattern_counts = materialize(
            lookup(graph, discovered, ["value"], spread_by="pattern")
            .groupBy("pattern")
            .agg(
                F.sum(pii_score).alias("personal"),
                F.sum(1 - pii_score).alias("unknown"),
            )
            .selectExpr("*", _FORM_EXPR)
        )
        sum_exprs = (F.sum(name).cast("double") for name in ("personal", "unknown"))
        form_totals = pattern_counts.groupBy("form").agg(*sum_exprs).collect()
        pii_total = sum(total for _, total, _ in form_totals)
        if abs(pii_total - previous_total) <= _CONVERGENCE_TOLERANCE * pii_total:
            break
        previous_total = pii_total
        form_totals_df = create_local_dataframe(
            graph.sparkSession, form_totals, _FORM_TOTALS_SCHEMA
        )
        pattern_scores = pattern_counts.join(
            F.broadcast(form_totals_df), "form"
        ).select("pattern", _pattern_reliability(config).alias("confidence"))
        reliable_patterns = materialize(
            pattern_scores.where(F.col("confidence") >= config.min_reliability)
        )
        pattern_matches = lookup(
            graph.where("NOT is_seed"),
            reliable_patterns,
            ["pattern"],
            spread_by="value",
        )
        discovered = materialize(
            _best_confidence_per_value(
                pattern_matches.select(*discovered.columns).union(shape_matches)
            )
        )
    return discovered


def _pattern_reliability(config: BootstrapConfig) -> Column:
    """Return the minimum of a pattern's precision and its contrast with others of the same form.

    Contrast is the odds ratio normalized to [0, 1]. It prevents generic context words from scoring
    as reliable in a corpus where most instances are seeds.
    """
    pii_count, unknown_count = (
        F.col(name).cast("double") for name in ("personal", "unknown")
    )
    precision = pii_count / (
        pii_count + config.unknown_weight * unknown_count + _PATTERN_SMOOTHING
    )
    pattern_odds = pii_count / (unknown_count + _CONTRAST_SMOOTHING)
    other_pii_count = F.col("all_personal") - pii_count + _PATTERN_SMOOTHING
    other_odds = other_pii_count / (
        F.col("all_unknown") - unknown_count + _CORPUS_SMOOTHING
    )
    return F.least(precision, pattern_odds / (pattern_odds + other_odds))


def _find_shape_matches(instances: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Find non-seed instances with the same shape as most distinct seeds of some kind."""
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[a-z]", "a")
    with_shapes = materialize(
        instances.select("value", "kind").distinct().withColumn("shape", shape)
    )
    seeds, candidates = (
        with_shapes.where(f"kind {op} '{DISCOVERED_KIND}'") for op in ("!=", "=")
    )
    kind_counts = F.broadcast(seeds.groupBy("kind").agg(F.count("*").alias("of_kind")))
    reliable_shapes = materialize(
        seeds.groupBy("kind", "shape")
        .count()
        .join(kind_counts, "kind")
        .groupBy("shape")
        .agg(F.expr(f"max(count / (of_kind + {_PATTERN_SMOOTHING})) AS confidence"))
        .where(F.col("confidence") >= config.min_reliability)
    )
    return _best_confidence_per_value(
        lookup(candidates, reliable_shapes, ["shape"], spread_by="value")
    )


def _best_confidence_per_value(matches: DataFrame) -> DataFrame:
    max_confidence = F.max("confidence").alias("confidence")
    return matches.where("confidence IS NOT NULL").groupBy("value").agg(max_confidence)


def _with_spans(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each ``row`` with its ``spans``. Texts that fail the prefilter are not shuffled."""
    mentions = materialize(
        documents.where(text_or_empty().rlike(_PREFILTER_REGEX))
        .select(document_key().alias("key"), F.inline(_find_mentions(text_or_empty())))
        .select(
            "key",
            F.struct("start", "rank", "end", "kind").alias("span"),
            F.lower("value").alias("value"),
            "kind",
            _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
            F.monotonically_increasing_id().alias("mention"),
        )
    )
    spans_by_key = materialize(
        lookup(
            mentions,
            discover_identifiers(mentions, config),
            ["value"],
            spread_by="mention",
        )
        .where(f"kind != '{DISCOVERED_KIND}' OR confidence IS NOT NULL")
        .groupBy("key")
        .agg(
            spans.select_span_fields(F.sort_array(F.collect_set("span"))).alias("spans")
        )
    )
    packed_rows = pack_rows(documents)
    passes_prefilter = text_or_empty("row.text").rlike(_PREFILTER_REGEX)
    return (
        packed_rows.where(passes_prefilter)
        .join(spans_by_key, "key", "left")
        .unionByName(packed_rows.where(~passes_prefilter), allowMissingColumns=True)
        .select(
            "row",
            F.coalesce("spans", F.array().cast(spans.SPANS_SCHEMA)).alias("spans"),
        )
    )


def _find_seed_spans(text: Column) -> Column:
    def find_valid_spans(rank: int, kind: str) -> Column:
        matches = spans.matches(text, SEED_FORMATS[kind], kind, rank)
        return F.filter(matches, lambda span: _is_valid(kind, span.value))

    return F.sort_array(
        F.concat(
            *(find_valid_spans(*ranked_kind) for ranked_kind in enumerate(SEED_FORMATS))
        )
    )


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        octet_regex = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_regex))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
    )
    return checksum % 10 == 0


def _find_mentions(text: Column) -> Column:
    """Find seed spans and the candidate identifiers that do not overlap them."""

    def drop_overlapping_candidates(mentions: Column) -> Column:
        def get_seed_offsets(field: str) -> Column:
            return F.transform(
                mentions, lambda span: F.when(span.kind != DISCOVERED_KIND, span[field])
            )

        def filter_mentions(prev_ends: Column, next_starts: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                overlaps = (prev_ends[i] > span.start) | (next_starts[i] < span.end)
                return (span.kind != DISCOVERED_KIND) | ~overlaps.eqNullSafe(True)

            return F.filter(mentions, should_keep)

        max_ends = prefix_scan(get_seed_offsets("end"), F.greatest)
        min_starts = F.reverse(
            prefix_scan(F.reverse(get_seed_offsets("start")), F.least)
        )
        return let(
            max_ends,
            lambda ends: let(min_starts, lambda starts: filter_mentions(ends, starts)),
        )

    candidates = spans.matches(
        text, _IDENTIFIER_REGEX, DISCOVERED_KIND, len(SEED_FORMATS)
    )
    return let(
        F.sort_array(F.concat(_find_seed_spans(text), candidates)),
        drop_overlapping_candidates,
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build 'b _', 'a b _' and 'b _ c' for a mention in 'a b _ c', if its line has those words."""

    def extract_word(context: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(F.lower(context), pattern, 1), F.lit(""))

    separator = r"[^\p{L}\p{N}\n]{0,4}"
    second_last_word = extract_word(
        before, rf"(\p{{L}}++){separator}\p{{L}}++{separator}\z"
    )
    base_pattern = F.concat(
        extract_word(before, rf"(\p{{L}}++){separator}\z"), F.lit(" _")
    )
    next_word = extract_word(after, rf"^{separator}(\p{{L}}++)")
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            base_pattern,
            F.concat(second_last_word, space, base_pattern),
            F.concat(base_pattern, space, next_word),
        )
    )
