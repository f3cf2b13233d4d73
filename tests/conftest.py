"""Shared fixtures: a Spark session, small edge-case tables and the supplied test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from matinee.queries.inputs import QueryInputs
from matinee.session import RECOMMENDED_SETTINGS
from tests import odd_tables
from tests.brute_force import ReferenceDataset


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.buffer.pageSize", "2m")
        .config(map=RECOMMENDED_SETTINGS)
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor such as 'sf0.01' to its test data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write(odd_tables.generate_tables(), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def inputs(spark, odd_dir):
    return QueryInputs(spark, odd_dir)


@pytest.fixture(scope="session")
def prepare(spark, odd_dir):
    """Provide a function that runs queries on the edge-case tables and returns a lookup for their results.

    Results are cached across tests. Scheduling overhead dominates on small tables, so queries run concurrently.
    """
    get_result = cache(lambda query: query(spark, odd_dir))

    def run_queries(*queries):
        with ThreadPoolExecutor(4) as pool:
            for query in queries:
                pool.submit(get_result, query)
        return get_result

    return run_queries


@pytest.fixture(scope="session")
def world(odd_dir):
    return ReferenceDataset.read(odd_dir)


@pytest.fixture(scope="session")
def train(inputs):
    return inputs.train()


@pytest.fixture(scope="session")
def catalog(inputs):
    return inputs.catalog()
