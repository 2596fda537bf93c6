"""Command-line interface: ``python -m payweir`` or ``spark-submit payweir/__main__.py``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from payweir.ml.deployment import RiskScorer
from payweir.ml.settings import DEFAULT_SETTINGS, ModelSettings
from payweir.operators.cleaning import get_in_scope_payments
from payweir.operators.policy_tuning import load_policy
from payweir.operators.risk import DEFAULT_POLICY, RiskPolicy
from payweir.operators.risk_reports import summarise_risk_levels
from payweir.plans.analysis import analyse
from payweir.plans.catalog import discover_jobs
from payweir.plans.scoring import export_risk_scores
from payweir.primitives.sampling import sample_rows
from payweir.session import build_session
from payweir.sources.files import publish_table
from payweir.sources.payment_csv import read_payments
from payweir.streaming.job import AVAILABLE_NOW, StreamOptions
from payweir.workspace import materialize


def _parse_model_setting(text: str) -> tuple[str, int | float]:
    name, _, value = text.partition("=")
    defaults = asdict(DEFAULT_SETTINGS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(defaults)}")
    return name, type(defaults[name])(value)


def _build_parser() -> argparse.ArgumentParser:
    policy_parser = argparse.ArgumentParser(add_help=False)
    policy_parser.add_argument(
        "--policy", help="the output folder of 'tuned_risk_policy'"
    )
    policy_parser.add_argument(
        "--classifier", help="the model behind the risk score; default: forest"
    )
    policy_parser.add_argument(
        "--high", type=float, help="the score at which HIGH starts; default: 70"
    )
    policy_parser.add_argument(
        "--medium", type=float, help="likewise for MEDIUM; default: 40"
    )

    common_parser = argparse.ArgumentParser(add_help=False, parents=[policy_parser])
    common_parser.add_argument(
        "--output", required=True, help="folder for tables, models and reports"
    )
    common_parser.add_argument(
        "--set",
        type=_parse_model_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a model setting, such as forest_trees=100",
    )

    parser = argparse.ArgumentParser(
        prog="payweir", description="Payment fraud analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    analyse_parser = subparsers.add_parser(
        "analyse", parents=[common_parser], help="run the whole fraud analysis"
    )
    analyse_parser.add_argument(
        "--input", required=True, help="a payment file or a folder of them"
    )
    analyse_parser.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by the suffix"
    )
    analyse_parser.add_argument(
        "--sample", type=int, metavar="ROWS", help="analyse a uniform sample only"
    )
    analyse_parser.add_argument(
        "--full-report", action="store_true", help="add the tables for all charts"
    )
    analyse_parser.add_argument(
        "--project", default="Payment fraud analysis", help="label for the summary"
    )
    analyse_parser.add_argument(
        "--dataset", help="label for the summary; default: the input path"
    )
    analyse_parser.add_argument(
        "--generated", help="ISO 8601 time for the summary; default: the start"
    )

    score_parser = subparsers.add_parser(
        "score",
        parents=[policy_parser],
        help="score new payments with an analysis's saved models",
    )
    score_parser.add_argument(
        "--input", required=True, help="a payment file or a folder of them"
    )
    score_parser.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by the suffix"
    )
    score_parser.add_argument(
        "--analysis", required=True, help="the output folder of 'analyse'"
    )
    score_parser.add_argument("--output", required=True, help="folder for the scores")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--interval", help="keep a stream running, with this pause between batches"
    )
    run_parser.add_argument(
        "--lateness", help="let a stream forget and ignore rows older than this"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print("\n".join(f"{name:30} {summary}" for name, summary in summaries.items()))
    elif args.command == "analyse":
        _run_analysis(build_session(), args)
    elif args.command == "score":
        _run_scoring(build_session(), args)
    else:
        _run_job(parser, args)


def _resolve_policy(args: argparse.Namespace) -> RiskPolicy:
    """Return the saved or default policy with command-line overrides applied."""
    policy = (
        load_policy(build_session(), args.policy) if args.policy else DEFAULT_POLICY
    )
    overrides = {name: getattr(args, name) for name in ("classifier", "high", "medium")}
    return replace(
        policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = ModelSettings(**dict(args.set))
    payments = read_payments(spark, args.input, args.format)
    if args.sample:
        payments = sample_rows(payments, "txn_id", args.sample, settings.seed)
    summary = analyse(
        payments,
        args.output,
        settings,
        project=args.project,
        dataset=args.dataset or args.input,
        generated=args.generated,
        full_report=args.full_report,
        policy=_resolve_policy(args),
    )
    summary.show(truncate=False, vertical=True)


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> None:
    scorer = RiskScorer.load(spark, args.analysis, _resolve_policy(args))
    payments = materialize(
        get_in_scope_payments(read_payments(spark, args.input, args.format))
    )
    id_cols = ("txn_id", "step", "nameorig", "namedest", "amount")
    summarise_risk_levels(
        export_risk_scores(scorer.score(payments), args.output, id_cols)
    ).show()


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in job_params else {}
    if args.set:
        job_kwargs["settings"] = ModelSettings(**dict(args.set))
    if (
        options := StreamOptions(args.interval, args.lateness, args.files_per_batch)
    ) != AVAILABLE_NOW:
        job_kwargs["options"] = options
    if (policy := _resolve_policy(args)) != DEFAULT_POLICY:
        job_kwargs["policy"] = policy
    error_messages = {
        "settings": "trains no model",
        "options": "is not a stream",
        "policy": "takes no policy",
    }
    for name, message in error_messages.items():
        if name in job_kwargs and name not in job_params:
            parser.error(f"{args.job} {message}")
    publish_table(
        job(build_session(), args.data, **job_kwargs), args.output, "result"
    ).show()
