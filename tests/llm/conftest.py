import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, repeated, without letters, and a long one."""
    return [None, "", " ", "a", "\n\n", "12 34", "word", "word", "Ünï cödé 😀 tëxt", "x" * 50,
            " leading and  double   spaces \n and\nbreaks \n", "tab\tand\u00a0others \u3000 too", "long text " * 5000]
