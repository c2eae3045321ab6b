import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of documents; also with columns that operators use inside."""

    def build(texts, clash=False, **columns):
        rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], None) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return df.selectExpr("*", "1 as component_id", "'x' as kept", "2 as key", "3 as row") if clash else df

    return build
