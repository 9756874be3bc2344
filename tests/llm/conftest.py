import pyarrow.parquet as pq
import pytest

from clicktide.storage import materialize
from tests.llm import corpus


@pytest.fixture(scope="session")
def texts() -> dict:
    return corpus.build_test_corpus()


@pytest.fixture(scope="session")
def documents(spark, texts):
    return materialize(corpus.make_documents_df(spark, texts), "documents")


@pytest.fixture(scope="session")
def table_texts(shop_dir) -> dict:
    table = pq.read_table(f"{shop_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
