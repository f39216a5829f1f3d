import uuid
from dataclasses import replace

import pytest

from tablecook.frames import create_report_df
from tablecook.operators import keys
from tablecook.session import build_session
from tablecook.sources.connection import Database
from tablecook.sources.database import DatabaseTable
from tablecook.sources.paths import SharedPath
from tablecook.sources.publishing import TransactionalFolder
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # These three settings reduce fixed overhead, which dominates the runtime of small jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tablecook-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database_name(spark, tmp_path):
    """Create an empty database in the session catalog and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/warehouse'")
    return name


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_report_df(spark, rows, schema)


@pytest.fixture
def database_table(spark):
    """Return a factory for tables in an in-memory Derby database embedded in Spark's JVM (no server or port)."""
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def create_table(name, columns, rows=None):
        with database.transaction(spark) as connection:
            connection.execute(f"CREATE TABLE {name} ({columns})")
        table = DatabaseTable(spark, database, name)
        if rows is not None:
            table.replace(rows)
        return table

    return create_table


@pytest.fixture
def stop_before_move(monkeypatch):
    """Return a function that injects a one-time failure before the first rename matching a (source, target) predicate.

    With ``killed``, rollback of earlier renames is disabled to simulate a killed process.
    """
    original_move = SharedPath.move_to

    def inject_failure(should_fail, killed=True):
        def move_or_fail(source, target):
            if should_fail(source, target):
                monkeypatch.setattr(SharedPath, "move_to", original_move)
                raise Stopped
            return original_move(source, target)

        monkeypatch.setattr(SharedPath, "move_to", move_or_fail)
        if killed:
            monkeypatch.setattr(TransactionalFolder, "_undo", lambda *args: None)

    return inject_failure


@pytest.fixture
def small_keys_are_heavy(monkeypatch):
    """Lower the thresholds so small inputs trigger skew handling and exceed the limit on broadcast heavy keys."""
    monkeypatch.setattr(keys, "HEAVY_KEY_ROWS", 2)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 6)
