"""All abusive texts in this module are synthetic test data."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payweir.llm import queries, toxicity
from payweir.llm.label_model import fit_label_model
from payweir.llm.linear import fit_logistic, sigmoid
from payweir.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    make_documents_df,
    replace_word,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return make_documents_df(spark, rows, "doc_id bigint, toxic int")


def scores(spark, texts, model) -> list[float]:
    df = with_clashing_columns(make_documents_df(spark, texts))
    return [row.score for row in score_toxicity(df, model).orderBy("doc_id").collect()]


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(20_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.9, 0.7, 0.6, 0.5, 0.6], [0.02, 0.05, 0.1, 0.03, 0.3]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1), 200
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[vote == 1].mean() for vote in votes.T], abs=0.06
    )
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.95


def test_logistic_fit_recovers_coefficients_from_soft_labels():
    features = np.random.default_rng(2).normal(size=(500, 3))
    targets = sigmoid(features @ [2, -1, 0])
    coefficients = fit_logistic(
        features.__matmul__, features.T.__matmul__, targets, np.ones(500), 1e-6
    )
    assert coefficients == pytest.approx([2, -1, 0], abs=0.02)


def test_learns_slang_from_few_noisy_labels(spark):
    def make_text(seed: int, is_toxic: bool) -> str:
        benign_text = generate_text(seed, 80)
        return (
            replace_word(benign_text, seed % 80, f"Grunk{generate_text(seed, 1, 'bb')}")
            if is_toxic
            else benign_text
        )

    corpus = [(i, make_text(i, i % 5 == 0)) for i in range(600)] + [
        (None, "x"),
        (0, None),
        (7, ""),
    ]
    labels = [(i, int(i % 5 == 0 or i % 97 == 1)) for i in range(300)]
    labels += [(None, 1), (301, None), (0, 0), (0, 1), (9_999, 1)]
    df = with_clashing_columns(make_documents_df(spark, corpus + corpus[:50]))
    model = fit_toxicity_model(
        df, with_clashing_columns(make_labels_df(spark, labels)), max_examples=250
    )
    held_out_scores = scores(
        spark, [make_text(1_000 + i, i % 2 == 0) for i in range(100)], model
    )
    assert min(held_out_scores[::2]) > 0.7 and max(held_out_scores[1::2]) < 0.3


def test_rule_based_labelling_functions_work_without_training_data(spark):
    model = fit_toxicity_model(make_documents_df(spark, []), make_labels_df(spark, []))
    toxic_texts = [
        "You IDIOT!",
        "I will hurt you",
        f"{generate_text(1, 40_000)} connard",
    ]
    assert min(scores(spark, toxic_texts, model)) > 0.5
    benign_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "Idiomatic prose"),
        (3, generate_text(1, 40_000)),
    ]
    assert scores(spark, benign_rows, model) == [pytest.approx(0.15, abs=0.15)] * 5
    assert scores(spark, [], model) == []


def test_many_labelling_functions_vote_correctly_and_distributed_fit_matches_local(
    spark, monkeypatch
):
    lexicons = {f"list_{i}": f"{generate_text(i, 2, 'dd')} slur{i}" for i in range(66)}
    insults = [" ".join(list(lexicons.values())[i % 60 :][: i % 4]) for i in range(200)]
    texts = [
        f"{generate_text(i, 30)} {words}{'!' * (i % 5)}"
        for i, words in enumerate(insults)
    ]
    labels_df = make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(80)])
    local_model = fit_toxicity_model(
        make_documents_df(spark, texts), labels_df, lexicons=lexicons
    )
    votes = dict(
        zip(
            local_model.voters.names,
            toxicity._compute_votes(pa.array(texts), local_model.voters).T,
        )
    )
    assert len(votes) == 80
    for name, words in lexicons.items():
        terms = set(words.split())
        assert votes[name].tolist() == [
            bool(terms & set(t.rstrip("!").split())) for t in texts
        ]
    for name, pattern in toxicity.HINT_PATTERNS.items():
        assert votes[name].tolist() == [
            bool(re.search(pattern, text)) for text in texts
        ]

    monkeypatch.setattr(toxicity, "MAX_GATHERED_VOTES", 0)
    distributed_model = fit_toxicity_model(
        make_documents_df(spark, texts), labels_df, lexicons=lexicons
    )
    assert distributed_model.label_model.prior == pytest.approx(
        local_model.label_model.prior, abs=0.01
    )
    assert scores(spark, texts, distributed_model) == pytest.approx(
        scores(spark, texts, local_model), abs=0.02
    )


def test_job_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", "toxic"))
    result = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, held_out, *_ in result
    )
    label_pairs = np.array(
        [
            (true_labels[i], predicted)
            for i, held_out, _, predicted in result
            if held_out and i in true_labels
        ]
    )
    assert 2 * label_pairs.all(axis=1).sum() / label_pairs.sum() > 0.85

    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == result
