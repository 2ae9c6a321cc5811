import pytest
from hypothesis import settings
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

settings.register_profile(
    "repeatable", derandomize=True, database=None, deadline=None, max_examples=60
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge-case documents, with extra columns whose names collide with those the operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    create_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
