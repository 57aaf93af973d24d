"""Run one corpus job on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelsync.llm import jobs
from reelsync.session import build_session

_JOBS = (
    jobs.document_languages,
    jobs.document_licenses,
    jobs.toxicity_scores,
    jobs.secret_spans,
    jobs.benchmark_leaks,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.nearest_embeddings,
    jobs.training_mix,
    jobs.shuffled_shards,
    jobs.spelling_variants,
    jobs.repaired_conversations,
    jobs.document_token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(prog="reelsync.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="new Parquet folder for the result; without it, a preview"
    )
    args = parser.parse_args(argv)
    result = jobs_by_name[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
