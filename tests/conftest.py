import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkline.operators.features import IS_TRAIN, build_feature_table
from rinkline.plans.inputs import load_archived_games
from rinkline.runtime import checkpoint
from rinkline.session import build_session
from rinkline.sources.feature_tables import write_feature_table
from tests.builders import make_random_matrix, write_tables
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.shuffle.partitions": "3",
        # Keep small inputs spread over several partitions, as large ones would be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[8]", spark_conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run `check(case)` concurrently and return futures by case, since one small job leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    yield lambda check, cases: {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def features_path(spark, large_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "features")
    write_feature_table(
        build_feature_table(load_archived_games(spark, large_dir)), path
    )
    return path


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Return a factory that writes the input tables (empty unless given rows) and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(scope="session")
def messy_dir(tables):
    return tables(**make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tables):
    return tables()


@pytest.fixture(scope="session")
def matrix(spark):
    return checkpoint(spark.createDataFrame(make_random_matrix(4000)).repartition(3))


@pytest.fixture(scope="session")
def train(matrix):
    return matrix.filter(IS_TRAIN)
