"""Tests for the corpus job CLI."""

import pytest

from starmill.llm.cli import main
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_reference_sql


def test_job_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    args = ["web_archive", sample_dir, str(tmp_path / "report")]
    main(args)
    with pytest.raises(FileExistsError):
        main(args)
    assert_same_rows(
        spark.read.parquet(args[-1]), run_reference_sql("web_archive", sample_dir)
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "SimHash" in capsys.readouterr().out
