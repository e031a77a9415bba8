import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.plans.feature_tables import final_feature_tables
from riskloom.queries.features_sql import FINAL_FEATURE_TABLES_SQL
from riskloom.runtime.local import create_local_dataframe
from riskloom.runtime.session import build_session
from riskloom.sources.tables import TrainTest, read_raw_tables
from tests import made_up
from tests.support import CLUSTER_PLAN_CONF, LocalFeatures, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with 1,600 training clients."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with missing values, duplicates, skewed keys and edge-case strings."""
    return made_up.write_tables(
        made_up.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def create_df(schema: str, *rows):
        return create_local_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    configure(CLUSTER_PLAN_CONF)


@pytest.fixture(scope="session")
def final_tables(spark, sample_dir) -> TrainTest:
    """Train and test tables with the 68 final features for the sample clients."""
    return final_feature_tables(read_raw_tables(spark, sample_dir))


@pytest.fixture(scope="session")
def local_features(sample_dir) -> LocalFeatures:
    """The same features as ``final_tables``, computed in DuckDB and standardized with NumPy."""
    return LocalFeatures(run_sql(FINAL_FEATURE_TABLES_SQL, sample_dir).to_pandas())
