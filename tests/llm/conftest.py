import pytest

from rinkline.llm.vocabulary import ENGLISH_RANKS_FILE, build_encoding, read_ranks
from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a factory that writes the corpus tables (empty unless given rows) and returns their directory."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )


@pytest.fixture(scope="session")
def encoding():
    return build_encoding(read_ranks(ENGLISH_RANKS_FILE))
