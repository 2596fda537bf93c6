"""A five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation, accepts null ids, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payweir.llm import decontamination, language, mixing, pii, secret_scan, simhash
from payweir.llm.queries import read_table
from payweir.workspace import run_stages


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one labelled language.

    Null and empty texts are dropped, as are texts where two languages tie. A null ``lang`` only
    excludes a document from training. Duplicate rows are either all kept or all dropped.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Documents are ordered by ascending id, nulls last, with ties broken by content. Duplicate rows
    collapse to one, and all null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and null and empty benchmark items match nothing. Duplicate rows
    are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(
    spark: SparkSession, docs: DataFrame, sf_dir: str, secrets: bool = False
) -> DataFrame:
    """Replace PII, and optionally ``secrets``, with placeholders. No documents are dropped.

    ``n_chars`` is updated when a text changes. Null texts, empty texts and texts with no matches
    are unchanged, and duplicate rows are redacted identically.
    """
    redacted = pii.redact_personal_data(docs)
    return secret_scan.redact_secrets(redacted) if secrets else redacted


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled occurrence.

    Adds or replaces ``n_tokens``, ``weight``, ``epoch`` and ``position``. Null is treated as its
    own source, sources of equal size get equal weights, and null and blank texts are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, redact_secrets: bool = False) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    overrides = {redact: partial(redact, secrets=redact_secrets)}
    stages = [
        partial(overrides.get(stage, stage), spark, sf_dir=sf_dir)
        for _, stage in STAGES
    ]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)
