import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture
def frame(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples.

    Extra columns are added to expose column name collisions.
    """
    extra_columns = "size kept score Quality label row key version content salt group first draw document new _place __"

    def create_documents_df(rows):
        docs_df = spark.createDataFrame(
            [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA
        )
        return docs_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in extra_columns.split())
        )

    return create_documents_df


@pytest.fixture
def label_frame(spark):
    return lambda rows: spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.fixture(scope="session")
def samples(sample_dirs):
    return str(sample_dirs / "sf0.01")
