"""Days and hours are those of UTC in any session."""

import pytest

from lexicount.functions.time import utc_day, utc_hour


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_day_and_hour_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("SELECT timestamp'2026-03-01 23:40:00Z' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59Z'")
        got = rows.select(utc_day("t").cast("string"), (utc_hour("t").cast("long") / 3600 % 24).cast("int")).collect()
        assert sorted(map(tuple, got)) == [("1969-12-31", -1), ("2026-03-01", 23)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
