"""Scoring service response times for transfers and cash-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import percent_or_null
from payweir.operators.cleaning import is_in_scope, is_valid_message

RESPONSE_TARGET_MS = 2000
OUTCOMES = ("on_time", "late", "unanswered")

# Maps each model required for a risk score to its response column.
REQUIRED_RESPONSES = {"forest": "fraud_prob", "isolation": "decision"}

_RESPONSE_TIME_COLUMNS = [f"{model}_at" for model in REQUIRED_RESPONSES]
_TOTAL_COLUMNS = [*(f"{outcome}_count" for outcome in OUTCOMES), "response_micros"]


def build_timing_events(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one event per payment arrival and required model response, in batch or streaming."""
    arrivals = feed.where(is_valid_message() & is_in_scope()).select(
        "payment_id", "received_at"
    )
    timestamp_exprs = (
        f"if(model_name = '{model}' AND {response_column} IS NOT NULL, called_at, null) AS {model}_at"
        for model, response_column in REQUIRED_RESPONSES.items()
    )
    required_calls = calls.where(F.col("model_name").isin(*REQUIRED_RESPONSES))
    responses = required_calls.selectExpr("payment_id", *timestamp_exprs).dropna(
        "all", subset=_RESPONSE_TIME_COLUMNS
    )
    return arrivals.unionByName(responses, allowMissingColumns=True)


def aggregate_payment_timings(events: DataFrame) -> DataFrame:
    """Return one row per payment with its latest timestamps. Duplicate events have no effect."""
    timestamp_aggs = (
        F.max(name).alias(name) for name in ("received_at", *_RESPONSE_TIME_COLUMNS)
    )
    return events.groupBy("payment_id").agg(*timestamp_aggs)


def classify_sla_outcomes(
    payment_timings: DataFrame, target_ms: float = RESPONSE_TARGET_MS
) -> DataFrame:
    """Classify each received payment as on time, late or unanswered.

    A payment is on time if all of its required responses arrived in under ``target_ms``.
    """
    missing_models_sql = ", ".join(
        f"if({model}_at IS NULL, '{model}', null)" for model in REQUIRED_RESPONSES
    )
    return (
        payment_timings.where("received_at IS NOT NULL")
        .selectExpr(
            "*", f"array_compact(array({missing_models_sql})) AS missing_replies"
        )
        .selectExpr(
            "payment_id",
            "received_at",
            f"if(size(missing_replies) = 0, greatest({', '.join(_RESPONSE_TIME_COLUMNS)}), null) answered_at",
            "(unix_micros(answered_at) - unix_micros(received_at)) / 1000 AS response_ms",
            "missing_replies",
            f"""CASE WHEN response_ms IS NULL THEN 'unanswered'
                     WHEN response_ms < {target_ms} THEN 'on_time'
                     ELSE 'late' END AS outcome""",
        )
    )


def compute_outcome_totals(sla_outcomes: DataFrame, sign: int = 1) -> DataFrame:
    """Convert outcomes to deltas for :func:`summarise_response_times`; ``sign=-1`` retracts them."""
    response_micros = (
        "cast(unix_micros(answered_at) - unix_micros(received_at) AS decimal(28, 0))"
    )
    return sla_outcomes.selectExpr(
        *(
            f"if(outcome = '{outcome}', {sign}L, 0L) AS {outcome}_count"
            for outcome in OUTCOMES
        ),
        f"{sign} * coalesce({response_micros}, 0) AS response_micros",
    )


def summarise_response_times(totals: DataFrame) -> DataFrame:
    """Return one row with answered payments' mean response time and the overall on-time rate."""
    sums = totals.agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _TOTAL_COLUMNS)
    )
    answered_count = F.expr("on_time_count + late_count")
    return sums.withColumns(
        {
            "mean_response_ms": F.try_divide(
                F.expr("double(response_micros)"), 1000 * answered_count
            ),
            "on_time_pct": percent_or_null(
                "on_time_count", answered_count + F.col("unanswered_count")
            ),
        }
    )
