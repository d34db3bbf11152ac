"""Loading compressed files in several runs, one of them cut off; all trips are made up for the tests."""

import bz2
import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallyho.plans.archives import load_trip_archives
from tests.builders import trip_line

FILES = {
    "a.csv": [trip_line(), trip_line(pickup="2013-01-07 09:00:00", total="5.5"), "medallion,hack_license", ""],
    "b.csv": [trip_line(pickup="no time", total="NA"), trip_line(distance="0")],
    "c d%20+.csv": ["junk"],
    "e.csv": [trip_line()] * 3,
}


def land(folder, *names):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / f"{name}.bz2").write_bytes(bz2.compress("".join(line + "\n" for line in FILES[name]).encode()))


def test_files_are_loaded_once_whatever_stops_the_job(spark, tmp_path, monkeypatch):
    source, out = tmp_path / "landing", str(tmp_path / "out")
    land(source)
    assert load_trip_archives(spark, str(source), out).collect() == []
    land(source, "a.csv", "b.csv")
    write, calls = DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        if "quarantine" in path:
            calls.append(path)
            raise OSError("the disk is full")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(Exception, match="the disk is full"):  # trips are written, the rest is not
        load_trip_archives(spark, str(source), out)
    assert calls
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    land(source, "c d%20+.csv")
    load_trip_archives(spark, str(source), out, files_per_batch=1)
    land(source, "e.csv")
    rows = sorted(map(tuple, load_trip_archives(spark, str(source), out).collect()))
    first, later = datetime.datetime(2013, 1, 5, 10), datetime.datetime(2013, 1, 7, 9)
    assert rows == [
        ("a.csv", 4, 2, 2, first, later, 17.5),
        ("b.csv", 2, 1, 1, None, None, None),
        ("c d%20+.csv", 1, 0, 1, None, None, None),
        ("e.csv", 3, 3, 0, first, first, 36.0),
    ]
    trips = spark.read.parquet(out + "/trips")
    days = {str(r.pickup_day): r["count"] for r in trips.groupBy("pickup_day").count().collect()}
    assert days == {"2013-01-05": 4, "2013-01-07": 1, "None": 1}
    rejected = spark.read.parquet(out + "/quarantine")
    assert sorted(r.value for r in rejected.collect()) == sorted(["medallion,hack_license", "", trip_line(distance="0"), "junk"])
