import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-corpus")
    return corpora.write_tables(
        folder,
        corpora.make_edge_case_documents(),
        corpora.make_edge_case_items(),
        corpora.make_edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("null-corpus")
    return corpora.write_tables(
        folder, [(None, None, None)] * 2, [(None, None)], [(None, None, None)] * 2
    )


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus", "null_corpus"])
def corpus(request):
    """Parametrize a test over all corpus folders."""
    return request.getfixturevalue(request.param)
