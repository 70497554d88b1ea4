"""Shared fixtures. All tests use one Spark session, set to a DST time zone to expose time zone dependencies."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from playmart.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        SparkSession.builder.master("local[*]")
        .appName("playmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the extracts at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as a large table would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def mount(spark):
    """Yield a function that mounts a local directory at a ViewFS URI resolvable only through this session's config."""
    mount_table = f"test-{uuid4().hex}"
    conf_key = f"fs.viewfs.mounttable.{mount_table}.link./data"

    def mount_directory(directory):
        spark.conf.set(conf_key, directory.as_uri())
        return f"viewfs://{mount_table}/data"

    yield mount_directory
    spark.conf.unset(conf_key)
