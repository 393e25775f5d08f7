import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from orgweave import session
from orgweave.sources.files import HadoopPath
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = session.get_local_settings() | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large, fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark_session = session.start("orgweave-tests", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails the job after it writes a table's files, just before the commit."""
    original_create_text = HadoopPath.create_text

    @contextmanager
    def fail_before_commit(table: str, version: int | None = None):
        commit_path = f"{table}/_commits/" + (
            "" if version is None else f"{version:010d}"
        )

        def commit_or_fail(hadoop_path, text):
            if commit_path in hadoop_path.path:
                raise InterruptedError("stopped by the test")
            original_create_text(hadoop_path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(HadoopPath, "create_text", commit_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame staged or published during the test, so intermediate plans can be inspected."""
    saved_dfs = []
    original_save = DataFrameWriter.save

    def capture_and_save(writer, *args, **kwargs):
        saved_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    return saved_dfs
