"""Results do not depend on the session time zone: days come from dates or from UTC instants."""

import os

import pytest

from compare import spark_rows
from wayfarer import queries

DAY_SENSITIVE = ["eligible_tickets", "route_profiles", "user_day_key", "load_fare_hour", "backtest_hit_rates",
                 "table_scan"]


@pytest.mark.parametrize("name", DAY_SENSITIVE)
def test_same_result_in_any_session_time_zone(spark, data_root, name):
    root = os.path.join(data_root, "sf0.001")
    job = getattr(queries, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, spark_rows(job(spark, root))))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = sorted(map(repr, spark_rows(job(spark, root))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far_east
