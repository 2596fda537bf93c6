"""Check that token counts using the single-token fast path match the reference tokenizers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from payweir.llm import mixing, queries, token_counts
from payweir.llm.vocabularies import load_vocabulary
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    generate_tokenizer_edge_cases,
    with_clashing_columns,
)

LONG_TEXTS = [
    generate_text(1, 400_000),
    "a" * 300_000,
    " " * 50_000 + "x",
    "<|endoftext|>" * 3,
]


@pytest.fixture(scope="module")
def whole(byte_level):
    return token_counts.find_single_token_strings(byte_level)


def test_handles_edge_case_rows_and_long_texts(spark, byte_level, byte_level_library):
    rows = [
        *enumerate([None, "", *generate_tokenizer_edge_cases(3000), *LONG_TEXTS]),
        *[(None, "twice")] * 2,
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    counts_df = token_counts.count_tokens(df, byte_level)
    assert counts_df.columns == [*df.columns, "n_bytes"]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(byte_level_library.encode(text or "")))
        for doc_id, text in rows
    )


def test_counts_match_sentencepiece(spark, pieces, piece_library):
    texts = [
        "",
        " ",
        "a▁ b▁",
        *generate_tokenizer_edge_cases(3000),
        generate_text(2, 50_000, "dd"),
    ]
    counts_df = token_counts.count_tokens(make_documents_df(spark, texts), pieces)
    expected = enumerate(map(len, piece_library.encode(texts)))
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(expected)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text(), min_size=1))
def test_counts_match_reference_on_arbitrary_unicode(
    texts, byte_level, whole, byte_level_library
):
    counts = token_counts.counts(pa.array(texts), byte_level, whole)
    assert counts.tolist() == [len(byte_level_library.encode(text)) for text in texts]


def test_merges_only_distinct_multi_token_words(byte_level, whole, monkeypatch):
    merged_words = []
    original_merge = byte_level.merge
    monkeypatch.setattr(
        type(byte_level),
        "merge",
        lambda _, words: merged_words.extend(words.to_pylist())
        or original_merge(words),
    )
    token_counts.counts(pa.array(["the house of zxqv and zxqv"]), byte_level, whole)
    assert merged_words == [" zxqv"]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    token_ids = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = load_vocabulary(spark, "tiny.json", str(tmp_path))
    assert token_counts.find_single_token_strings(vocabulary).to_pylist() == [
        "a",
        "ab",
        "b",
        "bc",
        "c",
    ]
    assert (
        token_counts.count_tokens(make_documents_df(spark, ["abc"]), vocabulary)
        .first()
        .n_tokens
        == 2
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_rejects_unsupported_tokenizers(spark, file):
    with pytest.raises(ValueError):
        load_vocabulary(spark, file)


def test_handles_empty_input_and_invalid_utf8(spark, byte_level, byte_level_library):
    assert (
        token_counts.count_tokens(make_documents_df(spark, []), byte_level).collect()
        == []
    )
    # Deliberately corrupted for this test: the middle byte is not valid UTF-8.
    malformed_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    counts_df = token_counts.count_tokens(malformed_df, byte_level).select(
        "n_bytes", "n_tokens"
    )
    assert counts_df.collect() == [(3, len(byte_level_library.encode("a�b")))]


def test_source_mixing_accepts_exact_token_counts(
    spark, byte_level, byte_level_library
):
    rows = [(i, generate_text(i, 20), "web") for i in range(5)]
    df = make_documents_df(spark, rows, "doc_id bigint, text string, source string")
    mixed_df = mixing.mix_sources(df, tokens=token_counts.token_count(byte_level))
    expected = [
        (doc_id, len(byte_level_library.encode(text))) for doc_id, text, _ in rows
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "n_tokens") == expected


def test_job_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, byte_level_library
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = [text or "" for text in documents["text"]]
    expected_counts = map(
        len, byte_level_library.encode_batch(texts, add_special_tokens=False)
    )
    assert collect_sorted_rows(
        queries.document_token_counts(spark, sample_dir)
    ) == sort_rows(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
        for doc_id, text, n_tokens in zip(documents["doc_id"], texts, expected_counts)
    )
