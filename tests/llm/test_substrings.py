import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payweir.llm import burrows_wheeler, queries, substrings
from tests.llm.made_up import (
    make_documents_df,
    replace_word,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def reference_removals(texts: list[str | None], length: int) -> list[tuple]:
    """(position, bytes, removed runs, kept bytes), by remembering every window."""
    seen, results = set(), []
    for position, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed[start : start + length] = True
            seen.add(window)
        runs = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            (position, len(data), [tuple(run) for run in runs.tolist()], kept)
        )
    return results


def collect_removals(table, length: int) -> list[tuple]:
    rows = substrings.remove_repeated_substrings(table, length).collect()
    return sort_rows(
        (i, size, [tuple(run) for run in runs], bytes(kept))
        for i, size, runs, kept in rows
    )


def make_edge_case_texts() -> list[str | None]:
    base = generate_text(1, 400)
    passage = generate_text(2, 40)
    return [
        None,
        "",
        base,
        base,
        replace_word(base, 200),
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "xyz" * 500,
        "ж" * 300,
        passage[:99],
        passage[:100] + "!",
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30, 'dd')}"
            for seed in range(3, 60)
        ),
        generate_text(99, 25_000) + base + generate_text(99, 12_000),
    ]


@settings(deadline=None, max_examples=200)
@given(st.text("ab\x00", min_size=1, max_size=60), st.integers(1, 12))
def test_common_prefixes_match_compared_rotations(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    rotations = burrows_wheeler.build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in rotations]
    assert prefixes == sorted(prefixes)
    expected = [
        next((i for i in range(limit) if a[i] != b[i]), limit)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    common = burrows_wheeler.build_bounded_lcp_array(data[rotations - 1], limit)
    assert common[1:].tolist() == expected


def test_removals_match_brute_force(spark):
    texts = make_edge_case_texts()
    table = with_clashing_columns(make_documents_df(spark, texts))
    assert collect_removals(table, 100) == sort_rows(reference_removals(texts, 100))


def test_common_anchors_and_cut_shards_lose_no_repeat(strained_spark, monkeypatch):
    small = dict(
        PIECE_WINDOWS=300,
        BLOCK_BYTES=500,
        SHARD_BYTES=900,
        CENSUS_ONE_IN=2,
        OCCURRENCES_PER_SHARD=4,
        PIECES_PER_SHARD=6,
    )
    for name, value in small.items():
        monkeypatch.setattr(substrings, name, value)
    crowd = [
        replace_word(generate_text(7, 150), i % 150, f"edit{i}") for i in range(120)
    ]
    texts = make_edge_case_texts()[:-1] + crowd
    assert collect_removals(make_documents_df(strained_spark, texts), 100) == sort_rows(
        reference_removals(texts, 100)
    )


def test_short_windows_over_two_letters(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 300))) for _ in range(60)]
    assert collect_removals(make_documents_df(spark, texts), 15) == sort_rows(
        reference_removals(texts, 15)
    )


def test_repeated_rows_are_one_document_and_null_ids_come_last(spark):
    text = generate_text(1, 40)
    size = len(text)
    table = make_documents_df(spark, [(None, text), (5, text), (5, text)])
    whole = (5, size, [], text.encode())
    assert collect_removals(table, 100) == [
        whole,
        whole,
        (None, size, [(0, size)], b""),
    ]


def test_of_two_texts_under_one_id_only_one_loses_the_shared_part(spark):
    text = generate_text(1, 40)
    table = make_documents_df(spark, [(5, f"x{text}x"), (5, f"y{text}y")])
    assert sorted(len(row[3]) for row in collect_removals(table, 100)) == [
        2,
        len(text) + 2,
    ]


def test_empty_table(spark):
    assert collect_removals(make_documents_df(spark, []), 100) == []


def test_windows_too_short_to_anchor_are_refused(spark):
    with pytest.raises(ValueError, match="min_length"):
        substrings.remove_repeated_substrings(make_documents_df(spark, []), 7)


def test_job_matches_brute_force_on_the_sample(spark, sample_dir):
    table = queries.read_table(spark, sample_dir, "documents")
    ids, texts = zip(*table.orderBy("doc_id").select("doc_id", "text").collect())
    expected = [
        (ids[i], size, size - len(kept), len(runs), hashlib.sha256(kept).hexdigest())
        for i, size, runs, kept in reference_removals(texts, 100)
    ]
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, sample_dir)
    ) == sort_rows(expected)
