import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_wiki import generate_edge_case_tables
from tests.support import get_shuffle_row_counts, write_inputs
from titlebridge.session import configure_session, create_local_session
from titlebridge.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that simulates cluster scale: no auto broadcast joins, and low partition and skew thresholds."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        # Identical rows compress so well that a hot key only registers as skew when there are many partitions.
        "shuffle.partitions": "64",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return configure_session(session)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the row count of each shuffle for the DataFrames written during a test."""
    row_counts = []
    original_save = DataFrameWriter.save

    def save_with_shuffle_counts(writer, *args):
        row_counts.extend(get_shuffle_row_counts(writer._df))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_shuffle_counts)
    return row_counts


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
