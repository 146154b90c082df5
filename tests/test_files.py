"""Landing-folder files feed the same plans as the input tables."""

import datetime as dt
import os
import tempfile

from shipwx.plans.weather import flatten_observations
from shipwx.sources.csv_files import read_csv_folder, write_csv_folder
from shipwx.sources.files import read_upload_files, read_weather_documents
from shipwx.sources.uploads import load_uploads


def test_files_on_storage(spark):
    folder = tempfile.mkdtemp(prefix="shipwx-landing-")
    # The files below are made up for the test.
    with open(os.path.join(folder, "positions_1.csv"), "w", newline="") as f:
        f.write("device_id,datetime,address_ip,address_port,original_message_id,raw_message\r\n"
                'st-a,1550066999,192.0.2.1,4000,msg_1,"A,51.5,N,4.5,E,1,2,150218,0.8,E"\r\n')
    with open(os.path.join(folder, "weather_1.json"), "w") as f:
        f.write('{"lat":51.3,"lon":4.1,"station_id":"S1","data":[{"datetime":"2019-02-13:01","temp":1.0}]}')
    valid, bad = load_uploads(read_upload_files(spark, folder))
    assert [r["device_id"] for r in valid.collect()] == ["st-a"] and bad.count() == 0
    rows = flatten_observations(read_weather_documents(spark, folder)).collect()
    assert [(r["station_id"], r["temp"]) for r in rows] == [("S1", 1.0)]


def test_csv_folder_keeps_null_empty_and_backslash_texts(spark, tmp_path):
    # Texts made up for the test, those that the null sign could be mistaken for among them.
    rows = [(i, t) for i, t in enumerate([None, "", "\\N", "\\\\N", "\\N\n", "a\\N", 'say "x",\ny'])]
    table = spark.createDataFrame(rows, "id int, text string")
    write_csv_folder(table, str(tmp_path / "out"))
    back = read_csv_folder(spark, str(tmp_path / "out"), table.schema)
    assert sorted((r["id"], r["text"]) for r in back.collect()) == rows


def test_documents_with_repeated_keys_are_read(spark):
    # Documents made up for the test; the last two are deliberately corrupted.
    station = '{"lat":51.3,"lat":51.4,"lon":4.1,"station_id":"S1","data":[{"datetime":"2019-02-13:01","temp":1.0}]}'
    bodies = [station, f"\n [{station}]", station + "," + station, station[:-1]]
    files = spark.createDataFrame(
        [(i, f"w{i}.json", dt.datetime(2019, 2, 14), b) for i, b in enumerate(bodies)],
        "file_id long, file_name string, received_at timestamp_ntz, body string",
    )
    assert sorted(r["file_id"] for r in flatten_observations(files).collect()) == [0, 1]


def test_csv_folder_spreads_one_partition_over_short_files(spark, tmp_path):
    table = spark.range(25).coalesce(1)
    write_csv_folder(table, str(tmp_path / "out"), records_per_file=10)
    back = read_csv_folder(spark, str(tmp_path / "out"), table.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(r["id"] for r in back.collect()) == list(range(25))
