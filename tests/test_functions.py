"""Column functions on hand-picked inputs, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playsync.functions import client_address, format_played_date, played_epoch


def one(spark, col, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_play_dates(spark):
    raw = [None, "0001-01-01T00:00:00Z", "2025-06-15T15:00:00.1234567Z", "2025-06-15T17:00:00+02:00",
           "2024-03-09T08:30:00.1234567Z", "2024-03-09T10:30:00+02:00", "2025-06-15", "junk"]
    assert one(spark, played_epoch, raw) == [0, 0, 1749999600, 1749999600, 1709973000, 1709973000, None, None]


def test_format_played_date_is_utc_to_the_second(spark):
    assert one(spark, format_played_date, [1709973000, 0], "bigint") == ["2024-03-09T08:30:00Z",
                                                                       "1970-01-01T00:00:00Z"]


@pytest.mark.parametrize("xff,real_ip,remote,expected", [
    (" 203.0.113.9 , 10.0.0.1", "198.51.100.2", "10.1.1.1:443", "203.0.113.9"),
    (", 10.0.0.1", None, "10.1.1.1:443", ""),
    ("", "198.51.100.2", "10.1.1.1:443", "198.51.100.2"),
    (None, "", "10.1.1.1:443", "10.1.1.1"),
    (None, None, "[2001:db8::1]:8080", "2001:db8::1"),
    (None, None, "2001:db8::1", "2001:db8::1"),
    (None, None, "@", "@"),
])
def test_client_address(spark, xff, real_ip, remote, expected):
    df = spark.createDataFrame([(xff, real_ip, remote)], "xff string, real_ip string, remote string")
    assert df.select(client_address("xff", "real_ip", "remote")).first()[0] == expected
