import pytest

from sheettrail.session import build_session
from sheettrail.sources.store import Store
from sheettrail.sources.tables import Tables
from tests.support import write_table_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any step that treats timezone-naive timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tables_of(spark, tmp_path):
    """Return a factory that writes the given tables, leaves the rest empty, and opens the directory as ``Tables``."""
    return lambda **tables: Tables(
        spark, write_table_folder(tmp_path / "tables", tables)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring the original values after the test."""
    original_conf = {}

    def override_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
