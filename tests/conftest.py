from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from phraselight.operators.joins import BROADCAST_LIMIT_SETTING
from phraselight.plans.inputs import OUTPUT_DIR_SETTING
from phraselight.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.tiny_corpus import write_tiny_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        OUTPUT_DIR_SETTING: str(tmp_path_factory.mktemp("output")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables plus edge case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(f"{data_root}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def tiny_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the `tiny_corpus` tables."""
    output_dir = tmp_path_factory.mktemp("tiny")
    write_tiny_tables(f"{data_root}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure: Callable[[str, object], None]) -> None:
    """Simulate large inputs by disabling broadcast joins and partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
