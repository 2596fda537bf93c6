"""Run one corpus job: ``python -m payweir.llm JOB --data IN --output OUT``."""

import argparse
from collections.abc import Sequence

from payweir.llm import queries
from payweir.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.repeated_substrings,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.leaked_secrets,
        queries.toxicity_scores,
        queries.similar_embeddings,
        queries.embedding_clusters,
        queries.document_token_counts,
        queries.tokenizer_alignment,
        queries.source_mixture,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="payweir.llm",
        description="\n".join(f"{name:24} {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
