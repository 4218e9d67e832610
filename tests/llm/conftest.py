import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; it has columns whose names clash with the operators' own."""

    def build(texts, first=0):
        rows = [(first + i, t, "en", "s", 0, "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, size int")

    return build
