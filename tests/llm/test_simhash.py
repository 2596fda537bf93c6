import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from payweir.llm import queries, simhash
from payweir.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    make_documents_df,
    replace_word,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_connected_components(fingerprints, similar_pairs)
    return sort_rows(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def test_groups_match_brute_force(strained_spark):
    base_text = generate_text(1, 300)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one two THREE",
        "É é x",
        "é É x",
        generate_text(2, 30_000),
    ]
    texts += [
        base_text,
        base_text.upper(),
        *(replace_word(base_text, i * 7) for i in range(40)),
    ]
    df = with_clashing_columns(make_documents_df(strained_spark, texts))
    result = simhash.find_near_duplicate_groups(df).collect()
    unsigned_rows = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in result
    ]
    assert sort_rows(unsigned_rows) == reference_clusters(list(enumerate(texts)))


@pytest.mark.parametrize("max_distance", [0, 2, 4, 6, 7])
def test_tiled_index_components_match_all_pairs_comparison(
    max_distance, spark, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 40)
    monkeypatch.setattr(simhash, "TALLIES_AT_ONCE", 5_000)
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fingerprints = (
        np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    )
    df = create_local_dataframe(spark, zip(signed_fingerprints), "fingerprint bigint")
    similar_pairs = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    edges = simhash.find_spanning_edges(df, max_distance).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(signed_fingerprints, similar_pairs)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (4, a),
        (4, a),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (4, c),
        (7, None),
        (8, ""),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(4, a), (None, b), (4, c), (7, None)]
    )
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(df), "doc_id", "component_id"
    )
    assert groups == sort_rows(
        [(4, 4)] * 3 + [(9, 4), (None, 4), (7, 7), (8, 7)] + [(None, None)] * 2
    )


def test_handles_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_clusters(rows)
