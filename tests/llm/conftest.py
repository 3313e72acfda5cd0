from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case documents in reverse order, including a null source and a source with no words."""
    docs = [
        (doc_id, text, "wordless" if doc_id < 4 else ["b", "É", None][doc_id % 3])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), reversed(docs))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
