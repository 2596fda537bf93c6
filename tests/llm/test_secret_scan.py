"""All credentials in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payweir.llm import queries, secret_scan
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Kd3Rt6Ym1Hs5Gc"


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(df, **options) -> dict:
    rows = secret_scan.find_secrets(df, **options).select("doc_id", "spans").collect()
    return {doc_id: [tuple(span) for span in spans] for doc_id, spans in rows}


def test_known_formats_match_reference_patterns_on_fuzzed_text(spark):
    fragments = [
        "ToKeN",
        "api_key",
        "passwd=",
        "secret :",
        "AKIA",
        "Q7Z9P2",
        "0123abcd" * 2,
        "toKen",
    ]
    fragments += [*" =\"'.\n😀x", "\u212a"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ]
    spans_by_doc = collect_secret_spans(make_documents_df(spark, texts))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_doc[doc_id] if span[0] != "entropy"
        ] == reference_spans(text), text


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 6 * math.log2(n / 6) for n in Counter(window).values())

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab-]^"[: 1 + size % 5], k=size)) for size in range(60)
    ]
    entropy_df = make_documents_df(spark, texts).select(
        "text", secret_scan.max_window_entropy(F.col("text"), "ab-]^", 6)
    )
    for text, max_entropy in entropy_df.collect():
        window_entropies = [entropy(text[i : i + 6]) for i in range(len(text) - 5)]
        assert max_entropy == pytest.approx(
            max(window_entropies, default=None), abs=1e-9
        )


def test_detects_high_entropy_secrets_and_ignores_benign_strings(spark):
    secrets = [
        RANDOM_KEY,
        "a" * 60 + RANDOM_KEY,
        "9F3A7C1E5B8D2046E1C7A9B3",
        "K7Q2M9X4ZP6W3RT8VN5JH1YD",
    ]
    benign_texts = [
        "3f2b8c1e-7d4a-49e6-b05c-91a8e6d3c7f4",
        "QuickBrownFoxJumpsOverLazyDogs",
        "docs/2024/quick-brown-fox-jumps-over",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "31415926535897932384626433832795",
        "a1B2" * 20,
        generate_text(1, 500, "bb"),
    ]
    df = make_documents_df(spark, [f"é {text} é" for text in secrets + benign_texts])
    actual = {
        i: [s for s in spans if s[0] == "entropy"]
        for i, spans in collect_secret_spans(df).items()
    }
    expected = [[("entropy", 2, 2 + len(secret))] for secret in secrets] + [[]] * len(
        benign_texts
    )
    assert actual == dict(enumerate(expected))
    assert (
        collect_secret_spans(df, allow_list=[])[7]
        and not collect_secret_spans(df, allow_list=["^q7Z"])[0]
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, f"token = '{'0f' * 20}' ok", "[ASSIGN]' ok"),
        (1, RANDOM_KEY * 1_000, "[ENTROPY]"),
        (1, RANDOM_KEY * 1_000, "[ENTROPY]"),
        (2, "passwd=12345678 " * 5_000, "[ASSIGN] " * 5_000),
        (3, "ab/" * 50_000, "ab/" * 50_000),
        (4, "", ""),
        (5, None, None),
    ]
    df = with_clashing_columns(make_documents_df(spark, [case[:2] for case in cases]))
    redacted_df = secret_scan.find_secrets(df)
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        case[::2] for case in cases
    )


def test_handles_empty_input(spark):
    assert collect_secret_spans(make_documents_df(spark, [])) == {}


def test_job_reports_known_formats_in_sample_data(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    result = queries.leaked_secrets(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected_spans = reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            expected_spans
        )
