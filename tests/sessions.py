"""The test Spark session, and the query-versus-SQL check that worker processes run in their own sessions."""

from starcast.plans.directory import named_queries, get_query_sql
from starcast.session import build_session
from tests.helpers import assert_matches_sql

# The suite runs thousands of tiny jobs, which benefit from neither the optimizing JIT compiler nor heap resizing.
_JVM_OPTIONS = "-Xms2g -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_session():
    """Get or create the local Spark session for this process."""
    spark = build_session("local[*]", _SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compare_with_sql(name, data_dir, settings):
    """Assert that a named query matches its reference SQL under the given session settings."""
    spark = get_local_session().newSession()
    query = named_queries()[name]
    for key, value in settings.items():
        spark.conf.set(key, value)
    assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query))
