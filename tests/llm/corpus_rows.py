import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number int, mark string, block string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns whose names operators might use."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), 7, "m", "b") for i, t in rows], SCHEMA)

    return build
