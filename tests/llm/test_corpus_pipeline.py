"""Corpus pipeline tests. All documents, addresses and passwords are synthetic."""

import pytest

import corpus_pipeline
from payweir.llm import __main__ as command_line
from payweir.llm import queries
from payweir.workspace import materialize
from tests.llm.made_up import (
    make_documents_df,
    replace_word,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(500, 30)


def write_data_dir(spark, data_dir, rows) -> str:
    docs_df = make_documents_df(
        spark, [(*row, len(row[1] or "")) for row in rows], SCHEMA
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(
        spark, [BENCHMARK_ITEM], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_changes_and_preserves_clean_documents(spark, tmp_path):
    rows = [(i, generate_text(i, 100), "aa", "large") for i in range(60)]
    rows += [(i, generate_text(i, 100, "bb"), "bb", "small") for i in range(60, 70)]
    rows += [
        (None, generate_text(70, 100), None, None),
        (71, generate_text(71, 20_000), "aa", "large"),
        (72, f"{generate_text(72, 50)} ann@example.org", "aa", "small"),
        (100, None, None, None),
        (101, "", "aa", "large"),
        (102, "12345 !!!", "aa", "large"),
        rows[0],
        (200, rows[1][1], "aa", "small"),
        (201, replace_word(generate_text(71, 20_000), 9), "aa", "large"),
        (300, f"{generate_text(300, 80)} {BENCHMARK_ITEM}", "aa", "large"),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes
    expected_ids = [row[0] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([100, 101, 102], [0, 200, 201], [300], [])
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == sorted(zip(expected_ids), key=repr)
    redacted_text = f"{generate_text(72, 50)} [EMAIL]"
    assert collect_sorted_rows(docs_df.where("doc_id = 72"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    source_counts = dict(collect_sorted_rows(mixed_df.groupBy("source").count()))
    assert source_counts["large"] < 61 and source_counts["small"] > 11


def test_redaction_stage_redacts_secrets_when_enabled(spark):
    rows = [
        (1, "a@b.cd password = made-up-123", 29),
        (2, "plain", 99),
        (None, None, None),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows, "doc_id bigint, text string, n_chars int")
    )
    redacted_df = corpus_pipeline.redact(spark, docs_df, "", secrets=True)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, *docs_df.columns[:3]) == [
        (1, "[EMAIL] [ASSIGN]", 16),
        *rows[1:],
    ]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_job_runs_from_command_line(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [(7, BENCHMARK_ITEM, "aa", "small")])
    command_line.main(
        ["benchmark_contamination", "--data", data_dir, "--output", f"{data_dir}/out"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/out"), "doc_id", "contaminated"
    ) == [(7, True)]


@pytest.mark.parametrize(
    "job", [queries.personal_data, queries.leaked_secrets, queries.source_mixture]
)
def test_jvm_only_jobs_use_no_python_udfs(job, spark, sample_dir, capsys):
    job(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
