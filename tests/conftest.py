from __future__ import annotations

import os
import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from quotelake.session import build_session
from quotelake.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving time, since results must not depend on the zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"), buckets=2)


@pytest.fixture
def uncoalesced_spark(spark):
    """Provide a session with AQE coalescing disabled, so small shuffles span several partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def folders_read(monkeypatch) -> set[str]:
    """Record the folders read from any database."""
    original_read, seen_folders = Database.read, set()

    def spy_read(database, table, folders=None):
        seen_folders.update(database.folders(table) if folders is None else folders)
        return original_read(database, table, folders)

    monkeypatch.setattr(Database, "read", spy_read)
    return seen_folders


@pytest.fixture
def rows_shuffled(monkeypatch) -> list[float]:
    """Record the row count of each shuffle stage upstream of a Parquet write."""
    original_write = DataFrameWriter.parquet
    lock = Lock()
    row_counts = []

    def spy_write(writer, path):
        df = writer._df.select("*")
        df.toArrow()
        with lock, redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        row_counts.extend(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return row_counts


@pytest.fixture
def interrupt(monkeypatch):
    """Provide a runner that simulates a crash before a job's n-th publish and returns whether it was interrupted."""

    def run(job, at_publish: int = 1) -> bool:
        original_publish = Database.publish
        attempts = count(1)

        def publish_or_interrupt(*args, **kwargs):
            if next(attempts) >= at_publish:
                raise InterruptedError
            original_publish(*args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(Database, "publish", publish_or_interrupt)
            try:
                job()
            except InterruptedError:
                return True
        return False

    return run
