import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins so that every lookup uses the code path for large tables."""
    monkeypatch.setattr("topicrec.llm.joins.BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
