"""Tests for the five corpus pipeline stages, each validated against its own input."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from starmill.llm import quality_rules, queries
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import (
    BruteForceBenchmarkMatcher,
    groups,
    measures,
    find_pattern_spans,
    simhash,
    token_ids,
)
from tests.llm.corpora import read_rows, write_corpus


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(version_dir))
        for version_dir in sorted(tmp_path.glob("[1-4]-*/v*"))
    ]
    assert [df.dtypes for df in stage_dfs] == [
        queries.read_table(spark, corpus_dir, "documents").dtypes
    ] * 4
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    filtered, deduplicated, decontaminated, redacted = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    eligible = [
        doc
        for doc in docs
        if (metrics := measures(doc[1]))[0] >= 50 and 2 * metrics[4] <= metrics[0]
    ]
    assert set(filtered) <= set(eligible) and len(filtered) >= 0.8 * len(eligible)

    sorted_docs = sorted(filtered, key=lambda doc: (doc[0] is None, doc[0] or 0))
    duplicate_groups = groups((simhash(text) for _, text in filtered), 4)
    assert_same_rows(
        deduplicated,
        [
            next(doc for doc in sorted_docs if simhash(doc[1]) in group)
            for group in duplicate_groups
        ],
    )

    benchmark = BruteForceBenchmarkMatcher(
        read_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    assert_same_rows(
        decontaminated,
        [doc for doc in deduplicated if not benchmark.contaminates(doc[1])],
    )

    assert_same_rows([doc[:1] for doc in redacted], [doc[:1] for doc in decontaminated])
    assert not any(find_pattern_spans(text) for _, text in redacted)
    assert {doc for doc in decontaminated if not any(map(str.isdigit, doc[1]))} <= set(
        redacted
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    tokenized = [
        (doc_id, token_ids(queries.word_tokens(), text)) for doc_id, text in redacted
    ]
    pieces = [
        (doc_id, i, tuple(ids[i : i + 4096]))
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 4096)
    ]
    stored = collect_rows(packed_df.select("doc_id", "start", "token_ids"))
    assert_same_rows(
        [(doc_id, start, tuple(ids)) for doc_id, start, ids in stored], pieces
    )


def test_run_writes_complete_ledger_reusable_with_other_policies(
    spark, odd_corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    filtered_df = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path))
    (path,) = tmp_path.glob("1-quality_rules/v*/_ledger")
    docs_df = queries.read_table(spark, odd_corpus_dir, "documents")
    ledger_df = spark.read.parquet(str(path))
    assert_same_rows(ledger_df.select("doc_id"), docs_df.select("doc_id"))
    assert_same_rows(filtered_df, quality_rules.filter_by_policy(docs_df))
    lenient = quality_rules.Policy("draft", quality_rules.RULES[1:])
    assert_same_rows(
        quality_rules.filter_by_ledger(docs_df, ledger_df, lenient),
        quality_rules.filter_by_policy(docs_df, lenient),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, odd_corpus_dir, name, stage
):
    docs_df = queries.read_table(spark, odd_corpus_dir, "documents")
    result = stage(spark, docs_df, odd_corpus_dir).toArrow()
    assert result["doc_id"].null_count > 0
    assert name == "packing" or result.column_names == docs_df.columns


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        return name, lambda _, df, __: calls.append(name) or df.filter(condition)

    stages = [
        make_stage("a", "doc_id < 9"),
        make_stage("b", "isnull(raise_error('lost'))"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_stage("b", "doc_id > 5")
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == 3
    assert calls == ["a", "b", "b"]


def test_changed_input_invalidates_stage_checkpoints(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, documents=[(1, "first", "en")])
    output_dir = str(tmp_path / "corpus")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, lambda _, df, __: df) for name in "ab"]
    )
    initial_df = corpus_pipeline.run(spark, data_dir, output_dir)
    initial_df.withColumn("doc_id", initial_df.doc_id + 1).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id"), [(1,), (2,)]
    )


def test_package_is_shipped_to_workers_when_not_installed(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from starmill.llm.queries import quality_ledger
from starmill.session import build_session
print(quality_ledger(build_session(settings={{"spark.master": "local[2]"}}), {sample_dir!r}).count())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
    assert int(result.stdout.split()[-1]) == len(
        read_rows(sample_dir, "documents", "doc_id")
    )
