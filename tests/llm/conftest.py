"""Corpus fixtures that every job is tested against."""

import pytest

from tests.llm.corpora import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an edge-case corpus directory, with extra columns that collide with the operators' column names."""
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
