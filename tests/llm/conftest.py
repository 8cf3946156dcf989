import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return edge-case documents.

    Covers nulls, empty and very long texts, duplicate rows and ids, and column name collisions.
    """
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
