import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(5, 1, 0), (5, 0, 1), (7, None, None), (None, 1, 1), (1, 0, 1), (8, 0, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_DOCUMENTS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
