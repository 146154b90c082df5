"""Reports over small tables, worked out by hand."""

import datetime as dt

from shipwx.plans import metrics, profile
from shipwx.schemas import BRONZE_SCHEMA

T0 = dt.datetime(2019, 2, 10, 8)
GOLD = "device_id string, datetime timestamp_ntz, event_date date, speed_over_ground_d double, wind_spd double"


def _gold(spark):
    """Gold rows made up for the test: two ships, two days, out of order."""
    rows = [("b", 26, 4.0, 3.0), ("a", 1, 6.0, 9.0), ("a", 0, 2.0, 5.0), ("a", 0.5, 4.0, None), ("a", 25, 1.0, 7.0), (None, 0, 9.0, 1.0), ("b", 0, None, 2.0)]
    times = [(s, T0 + dt.timedelta(hours=h), v, w) for s, h, v, w in rows]
    return spark.createDataFrame([(s, t, t.date(), v, w) for s, t, v, w in times], GOLD)


def test_total_ships_counts_each_known_ship_once(spark):
    assert [tuple(r) for r in metrics.total_ships(_gold(spark)).collect()] == [(2,)]


def test_hourly_speeds_come_in_order_of_the_hour(spark):
    day = T0.date()
    one = metrics.ship_hourly_avg_speed(_gold(spark), "a", day).collect()
    assert [tuple(r)[-2:] for r in one] == [(8, 3.0), (9, 6.0)]
    fleet = metrics.fleet_hourly_avg_speed(_gold(spark), day).collect()
    assert [tuple(r)[-2:] for r in fleet] == [(8, 5.0), (9, 6.0)]


def _bronze(spark):
    """Messages made up for the test; most are deliberately corrupted."""
    good = "A,51.5,N,4.5,E,1,2,150218,0.8,E"
    rows = [
        ("a", "1550066999", None, 1, "m1", good), ("a", "1550066999", None, None, "m2", good), ("a", "junk", None, 1, "m3", good),
        ("b", "1550066999", "192.0.2.1", 1, None, "A,51.5"), ("b", None, None, 1, "m4", None), (None, None, None, 1, "m5", good.replace("51.5", "x")),
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_missing_values_are_counted_by_column(spark):
    got = {r[0]: r[1] for r in profile.null_counts(_bronze(spark)).collect()}
    assert got == {"device_id": 1, "datetime": 2, "address_ip": 5, "address_port": 1, "original_message_id": 1, "raw_message": 1}


def test_messages_are_counted_by_device(spark):
    assert {tuple(r) for r in profile.device_counts(_bronze(spark)).collect()} == {("a", 3), ("b", 2)}
    assert [tuple(r) for r in profile.top_devices(_bronze(spark), 1).collect()] == [(1, "a", 3)]


def test_payloads_are_counted_by_whether_they_parse(spark):
    assert [tuple(r) for r in profile.parse_quality(_bronze(spark)).collect()] == [(3, 3)]
