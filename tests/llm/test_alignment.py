"""Test token alignment against a reference that tokenizes whole texts and enumerates every link."""

import hashlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payweir.llm import alignment, pair_counts, queries
from payweir.llm.perfect_hash import PerfectHash
from payweir.primitives import trees
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    generate_tokenizer_edge_cases,
    with_clashing_columns,
)

ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "a▁b",
            "!",
            "=" * 999,
            "ab" * 300,
            *generate_tokenizer_edge_cases(600),
        ]
    ),
    *(
        (1000 + i, generate_text(i, 300, language))
        for i, language in enumerate(["aa", "bb", "cc", "dd"])
    ),
    *[(None, "the same row, twice")] * 2,
]


@pytest.fixture(scope="module")
def plain_groups(byte_level_library, piece_library):
    byte_level_library.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = piece_library.id_to_piece(token_id)
        if piece_library.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def group_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = piece_library.encode(text or "")
        b_bytes = list(map(get_piece_bytes, b_ids))
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return []
        a_encoding = byte_level_library.encode(f" {text}", add_special_tokens=False)
        a_ids_by_end = dict(
            zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids)
        )
        b_ids_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
        groups = [([], [])]
        for end in sorted(a_ids_by_end | b_ids_by_end):
            for token_ids, ids_by_end in zip(groups[-1], (a_ids_by_end, b_ids_by_end)):
                token_ids.extend([ids_by_end[end]] if end in ids_by_end else [])
            if end in a_ids_by_end and end in b_ids_by_end:
                groups.append(([], []))
        return groups[:-1]

    return group_tokens


def reference_scores(rows, group_tokens) -> tuple[list[tuple], list[tuple]]:
    aligned_docs = [(doc_id, group_tokens(text)) for doc_id, text in rows]
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for _, groups in aligned_docs
    ]
    counts = Counter(link for doc_links in links_per_doc for link in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    scores = []
    for (doc_id, groups), doc_links in zip(aligned_docs, links_per_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(counts[link] == max_counts[link[0]] for link in doc_links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        count_sum = sum(map(counts.get, doc_links))
        scores.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(doc_links),
                num_best_links,
                count_sum,
                digest,
            )
        )
    pairs = [
        (*link, count, count == max_counts[link[0]]) for link, count in counts.items()
    ]
    return sort_rows(scores), sort_rows(pairs)


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.int64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_hash_of_similar_keys_uses_under_five_bits_per_key():
    keys = (np.arange(500)[:, None] << 32 | np.arange(400)).ravel()
    perfect_hash = PerfectHash.of(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(len(keys)))
    assert 64 * len(perfect_hash.words) < 5 * len(keys)


def test_token_groups_match_reference_on_edge_cases(
    spark, byte_level, pieces, plain_groups
):
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS))
    actual_rows = alignment.align_token_groups(docs_df, byte_level, pieces).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, groups))) for doc_id, groups in actual_rows
    ) == sort_rows((doc_id, plain_groups(text)) for doc_id, text in ROWS)


def test_large_group_links_are_aggregated_into_distinct_pairs():
    token_ids = [
        pa.array([[1, 2] * 100_000], pa.list_(pa.int32())),
        pa.array([[7] * 100_000 + [8]]),
    ]
    ((_, pairs, counts),) = alignment.Alignment(*token_ids, np.array([0, 1])).links()
    assert len(pairs) == 4 and counts.sum() == 200_000 * 100_001


def test_digests_serialize_variable_length_ids():
    a_groups = [[0, 9], [10], [1_000_000]]
    b_groups = [[99], [100, 0], [7]]
    group_arrays = (
        pa.array(groups, pa.list_(pa.int32())) for groups in (a_groups, b_groups)
    )
    digests = (
        alignment.Alignment(*group_arrays, np.array([0, 2, 2, 3])).digests().to_pylist()
    )
    first_digest, last_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"0,9|99;10|100,0", b"1000000|7")
    )
    assert digests == [first_digest, "", last_digest]


def test_aligns_long_text_without_truncation(spark, byte_level, pieces, plain_groups):
    rows = [(1, generate_text(1, 120_000)), (2, generate_text(2, 50))]
    scores_df = alignment.score_alignments(
        make_documents_df(spark, rows), byte_level, pieces
    )
    assert collect_sorted_rows(scores_df) == reference_scores(rows, plain_groups)[0]


def test_lookup_of_uncounted_pair_raises(spark, byte_level, pieces):
    counts = alignment.count_linked_pairs(
        make_documents_df(spark, [generate_text(1, 99)]), byte_level, pieces
    )
    shards = list(counts.shards.toArrow().to_struct_array())
    for unknown_pair in range(20):
        with pytest.raises(LookupError, match="never counted"):
            pair_counts.look_up_pair_counts(shards, np.array([unknown_pair]))


def test_handles_inputs_without_tokens(spark, byte_level, pieces):
    assert (
        alignment.score_alignments(
            make_documents_df(spark, []), byte_level, pieces
        ).collect()
        == []
    )
    # Deliberately malformed input: the middle byte is invalid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    scores = alignment.score_alignments(malformed_df, byte_level, pieces).collect()
    assert scores == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_job_matches_reference_on_sample_data(spark, sample_dir, plain_groups):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected_scores, _ = reference_scores(
        zip(documents["doc_id"], documents["text"]), plain_groups
    )
    assert (
        collect_sorted_rows(queries.tokenizer_alignment(spark, sample_dir))
        == expected_scores
    )
