import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    def build(texts, first=0):
        return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return build
