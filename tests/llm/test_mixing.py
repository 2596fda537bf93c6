import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payweir.llm import mixing, queries
from payweir.llm.mixing import MixTarget, mix_sources
from tests.llm.made_up import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
TOTALS = np.array([900_000, 80_000, 15_000, 5_000])


def compute_mixing_weights(spark, target: MixTarget) -> np.ndarray:
    totals_df = make_documents_df(
        spark, [(int(total),) for total in TOTALS], "total bigint"
    )
    scaled_totals = TOTALS ** mixing.bisect_exponent(totals_df, target)
    return scaled_totals / scaled_totals.sum()


def test_exponent_converges_to_entropy_target(spark):
    weights = compute_mixing_weights(spark, MixTarget(entropy=0.8, max_epochs=1e9))
    assert 0.8 <= -np.sum(weights * np.log(weights)) / math.log(4) < 0.80001


def test_max_epochs_overrides_entropy_target(spark):
    weights = compute_mixing_weights(
        spark, MixTarget(entropy=1, max_epochs=6, budget=2)
    )
    assert 5.999 < np.max(weights * 2 * TOTALS.sum() / TOTALS) <= 6


def test_extreme_targets_give_proportional_or_uniform_weights(spark):
    assert compute_mixing_weights(spark, MixTarget(entropy=0)) == pytest.approx(
        TOTALS / TOTALS.sum()
    )
    assert compute_mixing_weights(spark, MixTarget(1, max_epochs=1e9)) == pytest.approx(
        [0.25] * 4, abs=1e-5
    )


def test_token_quotas_are_filled_from_shuffled_epochs(spark, strained_spark):
    sources = ["large"] * 1_500 + ["medium"] * 200 + [None] * 50
    rows = [
        (i, generate_text(i, 1 + i % 20), source) for i, source in enumerate(sources)
    ]
    target = MixTarget(entropy=0.9, max_epochs=8, block_tokens=120)
    mixed_rows = mix_sources(
        make_documents_df(strained_spark, rows, SCHEMA), target
    ).collect()
    total_tokens = sum(1 + i % 20 for i in range(len(rows)))
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert sum(
        {row.source: row.weight for row in mixed_rows}.values()
    ) == pytest.approx(1)
    for source in set(sources):
        source_rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.position,
        )
        assert (
            -1
            < source_rows[0].weight * total_tokens
            - sum(row.n_tokens for row in source_rows)
            < 20
        )
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        counts = [
            counts_by_doc[i]
            for i, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        assert source_rows[0].position == 0 and source_rows[-1].position < 1
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
    null_source_docs = sorted(
        (row.position, row.doc_id) for row in mixed_rows if row.source is None
    )
    first_epoch, second_epoch = (
        [doc_id for _, doc_id in null_source_docs[start : start + 50]]
        for start in (0, 50)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    rerun_df = mix_sources(
        make_documents_df(spark, rows[::-1], SCHEMA).repartition(5), target
    )
    assert collect_sorted_rows(rerun_df, "doc_id", "epoch") == sort_rows(
        (row.doc_id, row.epoch) for row in mixed_rows
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (None, "a b", None),
        (1, "c", None),
        (1, "c", None),
        (2, generate_text(1, 50_000), None),
    ]
    rows = [*valid_rows, (3, None, None), (4, "", "blank"), (5, " \n", "blank")]
    df = with_clashing_columns(make_documents_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(df)
    assert mixed_df.columns == [*df.columns, "weight"]
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "source") == sort_rows(
        valid_rows
    )
    assert set(collect_sorted_rows(mixed_df, "epoch", "weight", "block")) == {
        (0, 1.0, "extra")
    }


def test_supports_custom_token_counts_and_budget(spark):
    df = make_documents_df(spark, [(i, "x", "only") for i in range(100)], SCHEMA)
    assert mix_sources(df, MixTarget(budget=0.25), tokens=F.lit(7)).count() == 25
    with pytest.raises(ValueError, match="budget"):
        mix_sources(df, MixTarget(budget=5))


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [], SCHEMA)).collect() == []


def test_job_matches_exponent_grid_search_on_skewed_sources(spark, tmp_path):
    sizes = TOTALS // 1000
    sources = np.repeat(list("abcd"), sizes).tolist()
    rows = [(i, generate_text(i, 10), source) for i, source in enumerate(sources)]
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scaled_sizes = sizes ** np.linspace(1, 0, 100_001)[:, None]
    weights = scaled_sizes / scaled_sizes.sum(axis=1, keepdims=True)
    feasible_weights = weights[(weights * sizes.sum() / sizes).max(axis=1) <= 4]
    meets_entropy = -(feasible_weights * np.log(feasible_weights)).sum(
        axis=1
    ) >= 0.95 * math.log(4)
    expected = (
        sizes.sum()
        * feasible_weights[meets_entropy.argmax() if meets_entropy.any() else -1]
    )
    counts_by_source = Counter(
        row.source for row in queries.source_mixture(spark, str(tmp_path)).collect()
    )
    assert [counts_by_source[source] for source in "abcd"] == pytest.approx(
        expected, abs=1
    )
    assert counts_by_source["d"] == 4 * sizes[-1]


def test_job_does_not_resample_balanced_sample_data(spark, sample_dir):
    ids = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        collect_sorted_rows(queries.source_mixture(spark, sample_dir), "doc_id") == ids
    )
