import pytest


@pytest.fixture(scope="session")
def odd(data_dir):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.01"
