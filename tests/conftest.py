"""Shared fixtures for the Spark session and shop datasets."""

import pytest

from tests.awkward_shop import write_edge_case_tables
from tests.support import get_data_dir, write_raw_tables
from tillscope.operators import cooccurrence, itemsets, joins, ordered, sequences, tiles
from tillscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", 5)
    monkeypatch.setattr(itemsets, "MAX_LISTED_SUBSETS", -1)
    monkeypatch.setattr(sequences, "FAN_IN", 8)
    monkeypatch.setattr(sequences, "MAX_LISTED_PATTERNS", -1)
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(cooccurrence, "TILE_PAIRS", 300)
    monkeypatch.setattr(cooccurrence, "ROW_ITEMS", 8)
    monkeypatch.setattr(tiles, "DENSE_CELLS", 60)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run the test with the default size thresholds, and again with the large-scale code paths forced."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_shop():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
