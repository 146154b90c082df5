"""Weather documents: shapes, invalid bodies, merges."""

import datetime as dt

from pyspark.sql import functions as F

from shipwx.jobs.inputs import WEATHER_RECEIPTS, merge_weather
from shipwx.plans.weather import (
    cell_observations,
    clean_observations,
    current_observations,
    flatten_observations,
    merge_observations,
    station_objects,
    unparsable_documents,
)
from shipwx.store import Lake

# The weather documents below are samples of the feed with plain values, some deliberately cut off or corrupted.
R = dt.datetime(2019, 2, 14, 1)
OBS = '{"datetime":"2019-02-13:01","temp":12.3,"rh":70.0,"wind_spd":5.0,"weather":{"icon":"c01d","code":"800","description":"Clear sky"}}'
STATION = '{"lat":51.32,"lon":"-4.18","city_name":"CityA","station_id":"ST-001","timezone":"Europe/Brussels","data":[' + OBS + "]}"


def _files(spark, bodies, received=None):
    rows = [(i + 1, f"f{i}.json", received or R, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, received_at timestamp_ntz, body string")


def test_object_and_array_bodies(spark):
    files = _files(spark, [STATION, "[" + STATION + "," + STATION.replace("ST-001", "ST-002") + "]",
                           STATION[:40], '{"lat":1,"lon":2,"data":null}', '{"lat":1,"lon":2,"data":[]}'])
    stations = {(r["file_id"], r["station_index"]): r for r in station_objects(files).collect()}
    assert set(stations) == {(1, 0), (2, 0), (2, 1), (4, 0), (5, 0)}
    assert stations[(1, 0)]["in_array"] is False and stations[(2, 1)]["in_array"] is True
    assert stations[(4, 0)]["n_observations"] is None and stations[(5, 0)]["n_observations"] == 0
    assert stations[(1, 0)]["station_lat"] == "51.32" and stations[(1, 0)]["station_lon"] == "-4.18"
    assert [r["file_id"] for r in unparsable_documents(files).collect()] == [3]
    rows = flatten_observations(files).collect()
    assert len(rows) == 3
    assert rows[0]["weather_description"] == "Clear sky"


def test_bodies_without_stations_give_no_rows_and_each_body_is_parsed_once(spark):
    bodies = ["[]", "{}", "5", "null", "[null]", '"text"', '{"lat":1,"data":[]}', "[" + STATION + ",null,{}]"]
    rows = flatten_observations(_files(spark, bodies))
    assert [(r["file_id"], r["station_id"]) for r in rows.collect()] == [(8, "ST-001")]
    # Stations are read by one parser; another only tests whether the body is valid.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1


def test_clean_cells_and_hours(spark):
    bad_hours = [OBS.replace("2019-02-13:01", h) for h in ["2019-02-13:24", "", "2019-02-30:01"]]
    body = STATION.replace(OBS, ",".join([OBS] + bad_hours)).replace('"data":[', '"data":[')
    clean = clean_observations(flatten_observations(_files(spark, [body]))).collect()
    assert [r["obs_time"] for r in clean] == [dt.datetime(2019, 2, 13, 1), None, None, None]
    assert (clean[0]["lat"], clean[0]["lon"]) == (51, -4)


def test_latest_receipt_wins_and_merge_is_idempotent(spark):
    revised = STATION.replace('"temp":12.3', '"temp":null')
    first = _files(spark, [STATION], R)
    later = _files(spark, [revised], R + dt.timedelta(days=1)).withColumn("file_id", F.lit(9).cast("long"))
    one = current_observations(clean_observations(flatten_observations(first)))
    both = merge_observations(one, clean_observations(flatten_observations(later)))
    rows = both.collect()
    assert len(rows) == 1 and rows[0]["temp"] is None and rows[0]["file_id"] == 9
    again = merge_observations(both, clean_observations(flatten_observations(later))).collect()
    assert [r.asDict() for r in again] == [r.asDict() for r in rows]


def test_only_whole_valid_json_is_read(spark):
    bad = [STATION.replace('"', "'"), STATION + "]", STATION + "] junk", STATION + "," + STATION, f"[{STATION}] x",
           STATION.replace("12.3", "NaN"), "", None, STATION.replace("CityA", "City\nA")]
    good = [STATION, f" [{STATION}]\n", STATION.replace('"lat":51.32', '"lat":1,"lat":51.32'), STATION.replace("CityA", "it's")]
    files = _files(spark, bad + good)
    assert sorted(r["file_id"] for r in unparsable_documents(files).collect()) == list(range(1, len(bad) + 1))
    assert sorted(r["file_id"] for r in flatten_observations(files).collect()) == list(range(len(bad) + 1, len(bad + good) + 1))


def test_merges_keep_other_days_and_every_receipt(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))

    def receive(file_id, body):
        return _files(spark, [body]).withColumn("file_id", F.lit(file_id).cast("long"))

    first = merge_weather(lake, receive(1, STATION))
    merge_weather(lake, receive(2, "{broken"))
    before = set(first.inputFiles())
    both = merge_weather(lake, receive(3, STATION.replace("2019-02-13:01", "2019-02-14:01")))
    merge_weather(lake, receive(4, "[broken"))
    assert before < set(both.inputFiles()) and both.count() == 2
    assert merge_weather(lake, receive(3, STATION)).count() == 2
    receipts = lake.read(*WEATHER_RECEIPTS).collect()
    assert {r["file_id"]: r["reason"] for r in receipts} == {1: None, 2: "invalid_json", 3: None, 4: "invalid_json"}


def test_only_kept_observations_are_moved_with_their_values(spark):
    rows = [(1, 1, 0, "b", 2.0), (1, 1, 0, "a", 1.0), (1, 1, 1, "b", 3.0), (None, 1, 0, "c", 4.0)]
    current = spark.createDataFrame(rows, "lat int, lon int, obs_time int, station_id string, wind_spd double")
    kept = cell_observations(current)
    assert sorted((r["obs_time"], r["station_id"], r["wind_spd"]) for r in kept.collect()) == [(0, "a", 1.0), (1, "b", 3.0)]
    # No ordering of all stations' rows within a cell.
    assert "Window" not in kept._jdf.queryExecution().optimizedPlan().toString()
