"""Jobs that run the corpus operators on a data directory with production settings."""

from collections.abc import Iterable
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.llm import (
    alignment,
    clustering,
    decontamination,
    language,
    mixing,
    pii,
    secret_scan,
    simhash,
    spans,
    substrings,
    token_counts,
    toxicity,
    url_filter,
    vantage_trees,
)
from payweir.llm.vocabularies import load_vocabulary
from payweir.sources.tables import create_local_dataframe

TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLING_INTERVAL = 20
CONTEXT_TOKENS = 512
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# DuckDB reference query for url_verdicts. Evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_uppercase.lower()}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_ASSIGNMENT_SQL = """
members_{0} AS (
    SELECT vec_id, vector, cluster, centroid,
           list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])
               AS distance
    FROM vectors, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_CENTROID_UPDATE_SQL = """
centroids_{1} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(component ORDER BY i) AS mean
        FROM (SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS component
              FROM members_{0}, range(1, 65) AS places(i) GROUP BY cluster, i)
        GROUP BY cluster
    ) USING (cluster)
)"""
# DuckDB reference query for embedding_clusters. Computes every distance in every iteration.
EMBEDDING_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(vector) = 64
),
centroids_0 AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vector AS centroid
    FROM vectors
    QUALIFY cluster < 16
),{"".join(f"{_ASSIGNMENT_SQL},{_CENTROID_UPDATE_SQL},".format(n, n + 1) for n in range(3))}
{_ASSIGNMENT_SQL.format(3)}
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_3
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the validated formats."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, pii.SEED_FORMATS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    scores = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a benchmark item and report the highest similarity."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "matches",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of 100 bytes or more."""
    return substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document sampling schedule that rebalances the sources for a training run."""
    mixture = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the known formats."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, secret_scan.KNOWN_FORMATS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl's allow and block rules to each page. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.where(~_is_held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "ambiguous"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector among all other vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLING_INTERVAL == 0)
    return vantage_trees.find_nearest_neighbours(queries, vectors)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and inertia after three k-means iterations with k = 16."""
    vectors = clustering.quantise(read_table(spark, data_dir, "embeddings"))
    assignments, centroids = clustering.cluster_vectors(vectors)
    cluster_stats = centroids.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "if(every(inertia IS NOT NULL) OVER (), try_sum(inertia) OVER (), null) AS inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 512-token context window."""
    vocabulary = load_vocabulary(spark, BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output per document and score the token pairs by corpus frequency."""
    files = (BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER)
    vocab_a, vocab_b = (load_vocabulary(spark, file, tokenizer_dir) for file in files)
    return alignment.score_alignments(
        read_table(spark, data_dir, "documents"), vocab_a, vocab_b
    )


def _is_held_out() -> Column:
    """Flag a deterministic quarter of the ids as held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _build_span_report(detections: DataFrame, fixed_kinds: Iterable[str]) -> DataFrame:
    """Report each document's spans, with counts and a digest for the fixed formats.

    Fixed-format spans do not depend on the corpus, so their digest is comparable across runs.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*fixed_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
