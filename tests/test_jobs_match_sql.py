"""Check that each job with a SQL equivalent returns the same rows as its reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from paysieve.cli import discover_jobs
from paysieve.operators.ordered import MIN_SLICE_ROWS_SETTING
from paysieve.plans import (
    evaluation_sql,
    exploration_sql,
    feature_tables_sql,
    features_sql,
    ingest_sql,
    investigation_sql,
    preparation_sql,
    reports_sql,
)
from paysieve.plans.exploration import class_t_test
from paysieve.sources.tables import FILES_PER_TRIGGER_SETTING
from paysieve.streaming import results_sql
from tests.support import assert_same_rows, run_sql, get_shared_tables_dir

JOBS = discover_jobs()
SQL_MODULES = (
    ingest_sql,
    exploration_sql,
    investigation_sql,
    features_sql,
    feature_tables_sql,
    preparation_sql,
    evaluation_sql,
    reports_sql,
)
SQL_STATEMENTS = {
    **{
        name.lower(): statement
        for module in SQL_MODULES
        for name, statement in vars(module).items()
        if name.lower() in JOBS
    },
    "exploratory_profile": exploration_sql.DESCRIBE_BY_CLASS,
    "stream_shard_ingest": results_sql.DISTINCT_SHARD_PAYMENTS,
    "stream_feed_upsert": results_sql.LATEST_FEED_STATES,
    "stream_outlier_counts": results_sql.HOURLY_OUTLIER_COUNTS,
    "stream_flow_fraud_rates": results_sql.FLOW_FRAUD_RATES,
    "stream_daily_confusion": results_sql.DAILY_CONFUSION,
}


@pytest.fixture(scope="module")
def cases(spark, awkward_dir) -> dict[str, tuple[SparkSession, str]]:
    """Map each test dataset to its Spark session and data directory.

    The edge-case dataset also uses a small slice size to split groups, a different
    session time zone and one file per streaming trigger.
    """
    edge_case_spark = spark.newSession()
    edge_case_spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    edge_case_spark.conf.set(FILES_PER_TRIGGER_SETTING, "1")
    edge_case_spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return {
        "shared": (spark, get_shared_tables_dir("sf0.001")),
        "awkward": (edge_case_spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, cases) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the jobs for all selected tests to a thread pool and yield their futures.

    These small jobs spend most of their time waiting on Spark, so several run concurrently.
    """

    def run_job(name: str, tables: str) -> pa.Table:
        return JOBS[name](*cases[tables]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (params["name"], params["tables"]): pool.submit(run_job, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "shared"])
def test_job(cases, results, name, tables):
    _, data_dir = cases[tables]
    assert_same_rows(
        results[name, tables].result(), run_sql(data_dir, SQL_STATEMENTS[name])
    )


def test_t_statistics(spark, awkward_dir):
    expected = run_sql(awkward_dir, exploration_sql.CLASS_T_STATISTICS)
    assert_same_rows(class_t_test(spark, awkward_dir).drop("p_value"), expected)
