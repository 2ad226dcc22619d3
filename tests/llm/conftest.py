import pytest

from deckmeta.llm.inputs import read_vocabulary


@pytest.fixture(scope="session")
def corpus(data_folder):
    """Return the path to the smallest sample corpus."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()
