import pytest


@pytest.fixture
def documents(spark):
    """Build a ``documents`` table from (doc_id, text) or (doc_id, text, lang, source) rows, with clashing extra columns."""

    def build(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "src")), 0, -1, 7, "x") for r in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, fp long, size int, key string"
        return spark.createDataFrame(full, schema)

    return build


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
