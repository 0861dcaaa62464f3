"""Tests that results are unchanged when stages are recomputed, as happens after executor loss."""

import pytest

from starmill.llm import queries
from starmill.session import run_in_parallel
from tests.comparison import assert_same_rows, collect_rows

# These jobs are sensitive to retries: they write files from tasks, assign row numbers within tasks, or are iterative.
JOBS = (
    queries.token_files,
    queries.web_archive,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.packed_sequences,
)


@pytest.mark.usefixtures("many_partitions")
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_corpus_dir, request
):
    def run_jobs():
        return run_in_parallel(
            spark, lambda job: collect_rows(job(spark, odd_corpus_dir)), JOBS
        )

    baseline = run_jobs()
    request.getfixturevalue("failing_executors")
    for job, rows in run_jobs().items():
        assert_same_rows(rows, baseline[job])
