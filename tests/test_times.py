"""UTC time parts do not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date, utc_hour, utc_weekday


def test_utc_parts_under_other_zones(spark):
    instants = [datetime(2019, 6, 1, 0, 0, 0, tzinfo=timezone.utc), datetime(2019, 6, 1, 23, 59, 59, tzinfo=timezone.utc),
                datetime(2019, 12, 31, 23, 30, tzinfo=timezone.utc), datetime(1969, 12, 31, 23, 0, 1, tzinfo=timezone.utc),
                datetime(2020, 2, 29, 12, 0, tzinfo=timezone.utc)]
    micros = [int(t.timestamp() * 1_000_000) for t in instants]
    want = [(t.hour, t.date(), t.weekday()) for t in instants]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Kiritimati"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(m,) for m in micros], "m bigint").select(F.timestamp_micros("m").alias("ts"))
            got = [(r[0], r[1], r[2]) for r in df.select(utc_hour("ts"), utc_date("ts"), utc_weekday("ts")).collect()]
            assert got == want, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
