import numpy as np
import pytest

from payweir.llm import language, queries
from payweir.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    sizes = dict(zip(SYLLABLES, (400, 30, 30, 5)))
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    rows += [
        (None, None, "aa"),
        (1, "", "ee"),
        (2, "1 2 3", "ee"),
        (3, generate_text(1, 9), None),
        *rows[:9],
    ]
    return fit_language_model(
        with_clashing_columns(make_documents_df(spark, rows, SCHEMA)), max_texts=150
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 8, 9, 100])
def test_decoding_corrects_bit_errors(languages):
    codewords = language.codewords(languages)
    n_bits = codewords.shape[1]
    distances = (codewords[:, None] != codewords).sum(axis=2) + n_bits * np.eye(
        languages, dtype=int
    )
    assert 2 * distances.min() >= n_bits
    margins = 5.0 * codewords
    margins[:, : (distances.min() - 1) // 2] *= -1
    decoder = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / n_bits), np.empty(0)
    )
    assert decoder.probabilities(margins).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (6, 30, 40_000)]
    texts = [
        generate_text(999, n_words, lang).upper().replace(" ", "!! ")
        for lang, n_words in cases
    ]
    for row in identify_languages(make_documents_df(spark, texts), model).collect():
        assert (
            row.lang_pred == cases[row.doc_id][0]
            and 0.5 < row.score <= 1
            and not row.ambiguous
        )


def test_mixed_language_text_is_ambiguous(spark, model):
    mixed_texts = [
        f"{generate_text(1, n_words, 'aa')} {generate_text(1, 100 - n_words, 'bb')}"
        for n_words in range(101)
    ]
    predictions = (
        identify_languages(make_documents_df(spark, mixed_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    ambiguous_ids = [row.doc_id for row in predictions if row.ambiguous]
    assert ambiguous_ids and 15 < min(ambiguous_ids) and max(ambiguous_ids) < 85


def test_handles_edge_case_rows(spark, model):
    valid_rows = [
        (None, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [*valid_rows, (2, None), (3, ""), (4, "12 ٣ 😀")])
    )
    predictions = collect_sorted_rows(identify_languages(df, model).where("doc_id > 1"))
    assert predictions == [(doc_id, "und", 0.0, True) for doc_id in (2, 3, 4)]
    identified_df = language.drop_unidentified(df, model)
    assert identified_df.dtypes == df.dtypes and collect_sorted_rows(
        identified_df, "doc_id", "text"
    ) == sort_rows(valid_rows)


def test_handles_zero_one_or_two_tied_languages(spark):
    def fit_and_predict(rows) -> list[tuple]:
        model = fit_language_model(make_documents_df(spark, rows, SCHEMA))
        return collect_sorted_rows(
            identify_languages(make_documents_df(spark, ["word"]), model)
        )

    assert fit_and_predict([]) == [(0, "und", 0.0, False)]
    assert fit_and_predict([(1, "other", "xx")]) == [(0, "xx", 1.0, False)]
    assert fit_and_predict([(1, "word", "yy"), (2, "word", "xx")]) == [
        (0, "xx", 0.5, True)
    ]


def test_fit_ignores_long_tail_of_rare_labels(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang) for lang in SYLLABLES for i in range(5)
    ]
    rows += [(i, generate_text(i, 3), f"stray {i}") for i in range(2_000)]
    assert fit_language_model(make_documents_df(spark, rows, SCHEMA)).languages == list(
        SYLLABLES
    )


def test_predictions_match_reference_implementation(spark, model):
    def reference_prediction(text: str) -> tuple[str, float]:
        data = f" {text} ".encode()
        counts = np.zeros(len(model.coefficients))
        for size in language.NGRAM_BYTES:
            for start in range(len(data) - size + 1):
                ngram = int.from_bytes(data[start : start + size], "little")
                counts[ngram * 2654435761 % 2**32 * len(counts) >> 32] += 1
        margins = np.sqrt(counts / counts.sum()) @ model.coefficients
        losses = (model.bit_weights * np.log1p(np.exp(-model.codewords * margins))).sum(
            axis=1
        )
        score = 1 / np.exp(2 * (losses.min() - losses)).sum()
        return model.languages[losses.argmin()], pytest.approx(score, abs=1e-4)

    texts = [
        f"{generate_text(7, 4, a)} {generate_text(8, 2, b)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    predictions = (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(reference_prediction, texts)
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    df = queries.read_table(spark, sample_dir, "documents")
    true_labels = dict(collect_sorted_rows(df, "doc_id", "lang"))
    result = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    assert (
        np.mean(
            [
                predicted == true_labels[i]
                for i, held_out, predicted, *_ in result
                if held_out
            ]
        )
        > 0.98
    )

    relabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    df.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_sorted_rows(queries.document_languages(spark, str(tmp_path))) == result
    )
