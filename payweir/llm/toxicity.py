"""Toxicity scoring with weak supervision (based on Ratner et al., 2016).

Lexicons and regex patterns act as labelling functions ("voters") on every document. Some are
hand-written; additional lexicons of words and stems are induced from the available labels to cover
other languages and local slang. A generative label model (:mod:`payweir.llm.label_model`), fitted
on the votes of the whole corpus, converts the votes into soft labels. These are used to train a
linear classifier on vote and term features.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payweir.llm.label_model import (
    LabelModel,
    expected_counts,
    fit_label_model,
    run_expectation_maximisation,
)
from payweir.llm.linear import fit_logistic, sigmoid
from payweir.llm.rows import first_per_key, sample_training_rows, valid_utf8_text
from payweir.llm.terms import (
    Uses,
    induce_lexicon,
    select_predictive_terms,
    find_term_occurrences,
    words_to_terms,
)
from payweir.workspace import materialize, releasing_shuffles

# Lexicons of abusive words, with one voter per category or language.
LEXICONS = {
    "name_calling": "idiot idiots moron morons imbecile cretin loser losers jerk clown dumbass",
    "contempt": "stupid dumb pathetic worthless disgusting brainless despicable repulsive",
    "dehumanising": "scum scumbag trash filth vermin subhuman degenerate lowlife",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead whore",
    "german": "arschloch dummkopf trottel scheiße vollidiot mistkerl abschaum",
    "french": "connard salope crétin abruti ordure merde imbécile",
    "spanish": "idiota imbécil gilipollas pendejo cabrón estúpido mierda escoria",
}
# Patterns for explicitly abusive phrases, in RE2 syntax.
PATTERNS = {
    "threat": r"(?i)\bi(?: will|'ll| am going to|'m gonna) (?:kill|hurt|beat|destroy) you\b",
    "incitement": r"(?i)\b(?:kill yourself|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f\*+c?k|sh[*!]t|b[*!]tch|a\*\*hole)",
}
# Weak stylistic signals that only correlate with abuse.
HINT_PATTERNS = {
    "shouting": r"(?:\b[A-Z]{3,}\W+){4}",
    "exclaiming": r"[!?]{3}",
    "accusing": r"(?i)\b(?:you people|shut up|you(?:'re| are) (?:such|nothing|just))\b",
}
# Thresholds for voters that pool matches across all lexicons:
# (min distinct words, min occurrences, min fraction of the text).
POOLED_VOTER_THRESHOLDS = {
    "any": (1, 1, 0),
    "several": (2, 2, 0),
    "many": (3, 3, 0),
    "dense": (1, 2, 0.005),
}
NUM_INDUCED_VOTERS = 4
# Max votes (patterns x voters) to collect to the driver. Larger label model fits run in Spark.
MAX_GATHERED_VOTES = 1 << 20

_VOTER_PENALTY, _TERM_PENALTY = 0.02, 2.0
# The total weight of unlabelled documents is capped at the larger of this and the labelled count.
_MIN_UNLABELLED_WEIGHT = 100


class Voters(NamedTuple):
    """Labelling functions, in the order induced, pooled, hand-written.

    ``term_votes`` holds the hand-written voters' votes for each of ``terms``. Words with an induced
    term are hash-partitioned across the induced voters, so no two of those fire on the same word.
    """

    names: list[str]
    is_trusted: np.ndarray
    terms: np.ndarray
    term_votes: np.ndarray
    is_induced: np.ndarray
    patterns: dict[int, str]

    def vote(self, texts: pa.Array, occurrences: Uses) -> np.ndarray:
        """Return votes per text. The vocabulary of ``occurrences`` must start with ``terms``."""
        votes = np.zeros((len(texts), len(self.names)), np.uint8)
        hits = occurrences.where(occurrences.terms < len(self.terms))
        distinct_hits, _ = hits.distinct(hits.terms)
        np.bitwise_or.at(
            votes, distinct_hits.rows, self.term_votes[distinct_hits.terms]
        )
        induced_hits = hits.where(self.is_induced[hits.terms])
        votes[induced_hits.rows, induced_hits.words % NUM_INDUCED_VOTERS] = 1
        hits, _ = hits.distinct(hits.words)
        distinct_counts, total_counts = (
            np.bincount(hits.rows, weights, len(texts))
            for weights in (None, hits.counts)
        )
        for voter, (min_words, min_count, min_fraction) in enumerate(
            POOLED_VOTER_THRESHOLDS.values(), NUM_INDUCED_VOTERS
        ):
            is_frequent = (total_counts >= min_count) & (
                total_counts >= min_fraction * occurrences.lengths
            )
            votes[:, voter] = (distinct_counts >= min_words) & is_frequent
        for voter, pattern in self.patterns.items():
            votes[:, voter] = pc.match_substring_regex(texts, pattern)
        return votes


class ToxicityModel(NamedTuple):
    """Fitted model. ``coefficients`` holds the intercept, voter weights, then term weights."""

    voters: Voters
    label_model: LabelModel
    vocabulary: np.ndarray
    coefficients: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    vocabulary_size: int = 2_000,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Fit a model on a corpus, given ``toxic`` labels (0 or 1) for some ``doc_id`` values.

    Lexicons are induced from at most ``max_examples`` labelled documents, and the classifier is
    trained on at most that many soft-labelled documents. Votes are counted over all documents.

    Label rows with a null id or value are ignored, and conflicting labels resolve to toxic. With no
    labels or no documents, the model relies only on the hand-written voters. Duplicate rows all
    contribute votes, but training examples are deduplicated by text. Any number of lexicons and
    patterns is supported.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("double").alias("label")
    )
    sampled_labels = materialize(
        sample_training_rows(
            binary_labels.dropna(), max_examples, "doc_id", order=F.desc("label")
        ).drop("draw")
    )
    docs_with_labels = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id", "left"
    )
    with releasing_shuffles(documents.sparkSession):
        examples = docs_with_labels.where("label IS NOT NULL").withColumn(
            "draw", F.xxhash64("text")
        )
        examples = materialize(first_per_key(examples, "draw", F.desc("label")))
        voters = _build_voters(lexicons, patterns, induce_lexicon(examples))
        label_model = _fit_label_model_from_votes(docs_with_labels, voters)
        texts = sample_training_rows(
            documents.select(valid_utf8_text().alias("text")), max_examples, "text"
        )
        sample = materialize(
            texts.withColumn(
                "label", _predict_soft_label(F.col("text"), voters, label_model)
            )
        )
        predictive_terms, _ = select_predictive_terms(
            sample, min_precision=0.5, limit=vocabulary_size
        )
    vocabulary = np.concatenate(
        [voters.terms, np.setdiff1d(predictive_terms, voters.terms)]
    )
    return ToxicityModel(
        voters, label_model, vocabulary, _train_classifier(sample, voters, vocabulary)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null and empty texts score like any non-abusive text, and long texts are not truncated. Null ids
    are passed through, and duplicate rows are all returned with the same score. Other columns are
    ignored, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        features = _extract_feature_indices(texts, model.voters, model.vocabulary)
        rows, columns, values = _to_sparse_coo(features, model.voters)
        return pa.array(
            sigmoid(np.bincount(rows, values * model.coefficients[columns]))
        )

    return documents.select(
        "doc_id", predict_toxicity(valid_utf8_text()).alias("score")
    )


def _build_voters(
    lexicons: Mapping[str, str], patterns: Mapping[str, str], induced_terms: np.ndarray
) -> Voters:
    derived_names = [
        *(f"induced_{i}" for i in range(NUM_INDUCED_VOTERS)),
        *POOLED_VOTER_THRESHOLDS,
    ]
    names = [*derived_names, *lexicons, *patterns, *HINT_PATTERNS]
    terms_by_voter = dict(
        enumerate(
            (words_to_terms(words.split()) for words in lexicons.values()),
            len(derived_names),
        )
    )
    terms = np.unique(np.concatenate([induced_terms, *terms_by_voter.values()]))
    term_votes = np.zeros((len(terms), len(names)), np.uint8)
    for voter, voter_terms in terms_by_voter.items():
        term_votes[:, voter] = np.isin(terms, voter_terms)
    patterns_by_voter = dict(
        enumerate(
            [*patterns.values(), *HINT_PATTERNS.values()],
            len(derived_names) + len(terms_by_voter),
        )
    )
    is_trusted = ~np.isin(names, list(HINT_PATTERNS))
    return Voters(
        names,
        is_trusted,
        terms,
        term_votes,
        np.isin(terms, induced_terms),
        patterns_by_voter,
    )


def _compute_votes(texts: pa.Array, voters: Voters) -> np.ndarray:
    return voters.vote(texts, find_term_occurrences(texts, voters.terms))


def _fit_label_model_from_votes(
    docs_with_labels: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model on the counts of each (vote pattern, label) pair."""

    @F.arrow_udf("binary")
    def compute_packed_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(_compute_votes(texts, voters), axis=1)), pa.binary()
        )

    votes_df = docs_with_labels.select(
        compute_packed_votes("text").alias("votes"), "label"
    )
    tally = materialize(votes_df.groupBy("votes", "label").count())
    num_patterns, num_labelled, num_unlabelled = tally.selectExpr(
        "count(*)", "sum(nvl2(label, count, 0))", "sum(nvl2(label, 0, count))"
    ).first()
    weight_cap = max(num_labelled or 0, _MIN_UNLABELLED_WEIGHT)
    doc_weight = F.when(
        F.isnull("label"), weight_cap / max(num_unlabelled or 0, weight_cap)
    ).otherwise(1.0)
    tally = tally.withColumn("weight", F.col("count") * doc_weight)
    if num_patterns * len(voters.names) > MAX_GATHERED_VOTES:
        return run_expectation_maximisation(
            partial(_aggregate_expected_counts, tally, voters)
        )
    collected_tally = tally.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    return fit_label_model(*_unpack_vote_patterns(collected_tally, voters))


def _unpack_vote_patterns(tally: pa.Table, voters: Voters) -> tuple[np.ndarray, ...]:
    """Return the votes, weights, labels and initial label estimates for packed vote patterns."""
    packed = np.frombuffer(b"".join(tally["votes"].to_pylist()), np.uint8)
    votes = np.unpackbits(
        packed.reshape(-1, (len(voters.names) + 7) // 8), 1, len(voters.names)
    )
    initial_labels = votes[:, voters.is_trusted].any(axis=1)
    return votes, tally["weight"].to_numpy(), tally["label"].to_numpy(), initial_labels


def _aggregate_expected_counts(
    tally: DataFrame, voters: Voters, model: LabelModel | None
) -> np.ndarray:
    shape = (2, *[len(voters.names), 2] * 2)

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            expected_counts(*_unpack_vote_patterns(pa.table(batch), voters), model)
            for batch in batches
        )
        total = sum(batch_counts, np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "mass": total.ravel()})

    cell_totals = (
        tally.mapInArrow(sum_partition_counts, "cell bigint, mass double")
        .groupBy("cell")
        .sum("mass")
    )
    return cell_totals.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)


def _predict_soft_label(
    text: Column, voters: Voters, label_model: LabelModel
) -> Column:
    @F.arrow_udf("double")
    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_compute_votes(texts, voters)))

    return compute_posterior(text)


def _extract_feature_indices(
    texts: pa.Array, voters: Voters, vocabulary: np.ndarray
) -> pa.ListArray:
    """Return the coefficient indices of each text's active features."""
    occurrences = find_term_occurrences(texts, vocabulary)
    votes, (distinct_hits, _) = voters.vote(texts, occurrences), occurrences.distinct(
        occurrences.terms
    )
    vote_rows, vote_columns = np.nonzero(
        np.pad(votes, ((0, 0), (1, 0)), constant_values=1)
    )
    rows = np.concatenate([vote_rows, distinct_hits.rows])
    columns = np.concatenate(
        [vote_columns, 1 + len(voters.names) + distinct_hits.terms]
    ).astype(np.int32)
    offsets = np.append(0, np.cumsum(np.bincount(rows)))
    return pa.ListArray.from_arrays(offsets, columns[np.lexsort((columns, rows))])


def _to_sparse_coo(features: pa.ListArray, voters: Voters) -> tuple[np.ndarray, ...]:
    """Return COO rows, columns and values. Term features are L2-normalised to avoid length bias."""
    rows = pc.list_parent_indices(features).to_numpy()
    columns = features.flatten().to_numpy()
    is_term = columns > len(voters.names)
    terms_per_row = np.maximum(np.bincount(rows, is_term), 1)
    return rows, columns, np.where(is_term, terms_per_row[rows] ** -0.5, 1.0)


def _train_classifier(
    sample: DataFrame, voters: Voters, vocabulary: np.ndarray
) -> np.ndarray:
    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return _extract_feature_indices(texts, voters, vocabulary)

    table = sample.select("draw", featurize("text"), "label").toArrow()
    _, features, labels = table.sort_by("draw").columns
    # Add one synthetic example per hand-written voter, and the same number with no votes, so that
    # voters that never fire in the sample still get a weight.
    manual_voters = range(
        NUM_INDUCED_VOTERS + len(POOLED_VOTER_THRESHOLDS), len(voters.names)
    )
    synthetic_features = [[0]] * len(manual_voters) + [
        [0, 1 + voter] for voter in manual_voters
    ]
    targets = np.concatenate(
        [
            labels.to_numpy(),
            np.zeros(len(manual_voters)),
            voters.is_trusted[manual_voters],
        ]
    )
    features = pa.concat_arrays(
        [*features.chunks, pa.array(synthetic_features, features.type)]
    )
    rows, columns, values = _to_sparse_coo(features, voters)
    penalty = np.repeat(
        [_VOTER_PENALTY, _TERM_PENALTY], [1 + len(voters.names), len(vocabulary)]
    )
    return fit_logistic(
        lambda coefficients: np.bincount(rows, values * coefficients[columns]),
        lambda residuals: np.bincount(columns, values * residuals[rows], len(penalty)),
        targets,
        np.ones(len(targets)),
        penalty,
        iterations=100,
    )
