"""Run one corpus job on a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from starmill.llm import queries
from starmill.llm.support.files import require_empty_folder
from starmill.session import build_session
from starmill.sources.scratch import scratch_scope

JOBS = (
    queries.web_archive,
    queries.document_languages,
    queries.quality_ledger,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.language_model_scores,
    queries.token_files,
    queries.packed_sequences,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments. Fail fast if the output folder is not empty."""
    parser = argparse.ArgumentParser(prog="python -m starmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds each table as <name>.parquet"
        )
        job_parser.add_argument("output_dir", help="a new or empty folder")
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)

    spark = build_session("starmill-corpus")
    output_folder = require_empty_folder(spark, arguments.output_dir)
    with scratch_scope():
        arguments.job(spark, arguments.data_dir).write.mode("append").parquet(
            output_folder.path
        )
