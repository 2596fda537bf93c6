import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payweir.llm import decontamination, queries
from payweir.llm.arrays import split_words
from payweir.llm.decontamination import (
    HammingIndex,
    benchmark_matches,
    drop_contaminated,
)
from tests.llm.made_up import (
    make_documents_df,
    replace_word,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, "item_id bigint, text string")


def found(docs_df, benchmark_df) -> dict:
    return {
        row.doc_id: row.matches
        for row in benchmark_matches(docs_df, benchmark_df).collect()
    }


@pytest.fixture(params=["mapped on every executor", "left on shared storage"])
def any_index_size(request, monkeypatch):
    if request.param == "left on shared storage":
        monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 0)
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300_000)


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = [rng.permutation(64) < rng.integers(radius + 3) for _ in range(2_000)]
    probes = np.tile(fingerprints, 10) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    index = HammingIndex.of(fingerprints, radius)
    assert set(index.search(probes, radius)) == set(map(tuple, expected.tolist()))
    assert sum(array.nbytes for array in index) == HammingIndex.size(
        len(fingerprints), radius
    )


def test_similarity_weights_shingles_by_length_and_count():
    a = Counter({b"long one": 2, b"x": 1})
    b = Counter({b"long one": 1, b"yy": 1})
    assert decontamination.weighted_containment(a, b) == 8 / (16 + 1)


def test_matches_items_of_any_length_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", 997)
    lengths = [*range(1, 70), 300, 700]
    items = [generate_text(length, length, "cc") for length in lengths]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(13)]
    texts = [
        f"{generate_text(offset, offset)} {items[item_id]} {generate_text(item_id, item_id % 3)}"
        for item_id, offset in cases
    ]
    matches = found(make_documents_df(spark, texts), make_benchmark_df(spark, items))
    for doc_id, (item_id, offset) in enumerate(cases):
        assert [tuple(match) for match in matches[doc_id]] == [
            (item_id, offset, lengths[item_id], 1.0)
        ]


def test_matches_only_near_duplicates(spark):
    item = generate_text(1, 120, "dd")
    texts = [
        item.upper().replace(" ", "!!\n“"),
        f"{generate_text(2, 40_000)} {replace_word(item, 60)} {generate_text(3, 50)}",
        " ".join(item.split()[:80]) + " " + generate_text(4, 80),
        " ".join(reversed(item.split())),
        " ".join(item.split()[:60]),
        " ".join(item.split()[60:]),
    ]
    matches = found(
        make_documents_df(spark, texts).orderBy("doc_id"),
        make_benchmark_df(spark, [item]),
    )
    assert [len(matches[i]) for i in range(len(texts))] == [1, 1, 0, 0, 0, 0]
    assert matches[0][0].similarity == 1 and 0.8 < matches[1][0].similarity < 1


def test_compares_long_words_without_truncation(spark, any_index_size):
    item = " ".join("x" * length for length in (7, 8, 9, 32, 33, 500_000))
    matches = found(
        make_documents_df(spark, [f"so {item}", f"{item}y"]),
        make_benchmark_df(spark, [item]),
    )
    assert [len(matches[0]), len(matches[1])] == [1, 0]


def test_searches_large_benchmark_across_shards(spark, monkeypatch, any_index_size):
    monkeypatch.setattr(decontamination, "SHARD_WINDOWS", 40)
    items = [generate_text(seed, 25, "bb") for seed in range(20)]
    matches = found(
        make_documents_df(spark, [" ".join(items), generate_text(1, 99)]),
        make_benchmark_df(spark, items),
    )
    assert [match.item_id for match in matches[0]] == list(range(20)) and matches[
        1
    ] == []


def test_oversized_index_is_not_copied_to_executors(strained_spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "MAX_INDEX_BYTES", HammingIndex.size(100, radius=11)
    )
    monkeypatch.delattr(decontamination, "publish_shards")
    items = [generate_text(1, 10, "bb"), generate_text(2, 90, "cc")]
    texts = [" ".join(items)] * 60 + [generate_text(1, 99)]
    matches = found(
        make_documents_df(strained_spark, texts),
        make_benchmark_df(strained_spark, items),
    )
    assert [[match.item_id for match in matches[i]] for i in range(61)] == [
        [0, 1]
    ] * 60 + [[]]


def test_text_is_fingerprinted_once_for_all_shards(monkeypatch):
    def build_shard(seed: int) -> decontamination.ItemShard:
        items = pa.table(
            {"item_id": [seed], "text": [generate_text(seed, 25)], "shortest": [22]}
        )
        row = decontamination.ItemShard.build(items, radius=3).to_struct_array()[0]
        return decontamination.ItemShard(row)

    shards = list(map(build_shard, range(5)))
    original_majority = decontamination._majority
    calls = []
    monkeypatch.setattr(
        decontamination,
        "_majority",
        lambda *args: calls.append(1) or original_majority(*args),
    )
    words = split_words(pa.array([f"{generate_text(9, 80)} {generate_text(3, 25)}"]))
    matches = decontamination.find_matches(
        words, shards, decontamination.MatchRule(radius=3)
    )
    assert matches == [[(3, 80, 25, 1.0)]] and len(calls) == 1


def test_handles_null_empty_and_duplicate_rows(spark, any_index_size):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, clean_text),
        (4, clean_text),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    match_counts_df = benchmark_matches(
        docs_df, with_clashing_columns(benchmark_df)
    ).selectExpr("size(matches)")
    assert collect_sorted_rows(match_counts_df) == [(0,)] * 4 + [(1,)] * 3
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        decontaminated_df.dtypes == docs_df.dtypes
        and collect_sorted_rows(decontaminated_df, "doc_id", "text") == rows[3:]
    )


def test_empty_tables(spark, any_index_size):
    assert (
        found(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [generate_text(1, 20)]),
        )
        == {}
    )
    assert found(
        make_documents_df(spark, [generate_text(1, 20)]), make_benchmark_df(spark, [])
    ) == {0: []}
    assert found(
        make_documents_df(spark, [generate_text(1, 20)]),
        make_benchmark_df(spark, [None]),
    ) == {0: []}


def load_words_by_id(
    spark, data_dir: str, table_name: str, id_column: str
) -> dict[int, list[str]]:
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, table_name), id_column, "text"
    )
    return {row_id: re.findall(r"[^_\W]+", text.lower()) for row_id, text in rows}


def count_bigrams(words: list[str]) -> Counter:
    return Counter(f"{a} {b}".encode() for a, b in zip(words, words[1:]))


def test_job_matches_brute_force_search_on_sample_data(
    spark, sample_dir, any_index_size
):
    def compute_containment(item_bigrams: Counter, candidate_bigrams: Counter) -> float:
        overlap = sum(
            len(bigram) * min(count, candidate_bigrams[bigram])
            for bigram, count in item_bigrams.items()
        )
        return overlap / sum(map(len, item_bigrams.elements()))

    items = load_words_by_id(spark, sample_dir, "benchmark", "item_id")
    bigrams_by_item = {item_id: count_bigrams(item) for item_id, item in items.items()}
    expected = {}
    for doc_id, words in load_words_by_id(
        spark, sample_dir, "documents", "doc_id"
    ).items():
        doc_bigrams = count_bigrams(words)
        expected[doc_id] = [
            item_id
            for item_id, item_bigrams in sorted(bigrams_by_item.items())
            if len(item_bigrams.keys() & doc_bigrams.keys()) > 2
            and compute_containment(item_bigrams, doc_bigrams) >= 0.8
            if any(
                compute_containment(
                    item_bigrams,
                    count_bigrams(words[start : start + len(items[item_id])]),
                )
                >= 0.8
                for start in range(len(words))
            )
        ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(expected.values())
    assert dict(result_df.select("doc_id", "matches.item_id").collect()) == expected


def test_recall_is_at_least_90_percent_for_single_word_edits(spark, sample_dir):
    rng, texts = random.Random(1), []
    for words in load_words_by_id(spark, sample_dir, "benchmark", "item_id").values():
        for num_removed, inserted_words in ((1, ["changed"]), (0, ["added"]), (1, [])):
            position = rng.randrange(len(words))
            padding = generate_text(len(texts), rng.randrange(40))
            texts.append(
                " ".join(
                    [
                        padding,
                        *words[:position],
                        *inserted_words,
                        *words[position + num_removed :],
                        padding,
                    ]
                )
            )
    matches = found(
        make_documents_df(spark, texts),
        queries.read_table(spark, sample_dir, "benchmark"),
    )
    assert sum(map(bool, matches.values())) >= 0.9 * len(texts)
