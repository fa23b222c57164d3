"""Run one corpus job on a folder of Parquet tables and write the result to a table named after the job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.runtime import build_session
from tillwatch.sources.tables import table_path

JOBS = (
    queries.identify_languages,
    queries.score_toxicity,
    queries.score_quality,
    queries.find_personal_data,
    queries.group_similar_documents,
    queries.group_similar_embeddings,
    queries.remove_repeated_passages,
    queries.search_nearest_vectors,
    queries.mix_sources,
    queries.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data", help="the folder with the tables documents, labels and embeddings"
        )
        job_parser.add_argument(
            "output", help="the folder in which the result is stored"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(
        table_path(args.output, args.job.__name__)
    )


if __name__ == "__main__":
    main()
