"""Restart and batching behaviour of the upsert and streaming jobs."""

import shutil

from pyspark.sql import functions as F

from tallyho.plans import streams, trips, upserts

from .compare import rows_match


def _same(a, b, key):
    ok, why = rows_match(a.collect(), [tuple(r[c] for c in a.columns) for r in b.collect()], a.columns, key)
    assert ok, why


def test_upserts_do_not_depend_on_batching(spark, sf001, tmp_path):
    one = upserts.upsert_clean_trips(spark, sf001, out=str(tmp_path / "one"), batches=1)
    many = upserts.upsert_clean_trips(spark, sf001, out=str(tmp_path / "many"), batches=9)
    _same(one, many, ["medallion", "hack_license", "pickup_datetime"])
    days = upserts.upsert_driver_day_features(spark, sf001, out=str(tmp_path / "days"), batches=7)
    again = upserts.upsert_driver_day_features(spark, sf001, out=str(tmp_path / "days"), batches=7)
    _same(days, trips.driver_day_features(spark, sf001), ["hack_license", "day"])
    _same(again, days, ["hack_license", "day"])


def _split_by_file(spark, sf001, folder):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = lines.filter(F.col("file").isin(list(half)))
    rest = lines.filter(~F.col("file").isin(list(half)))
    return first, rest


def test_streams_resume_after_restart(spark, sf001, tmp_path):
    source = tmp_path / "source" / "trip_lines"
    first, rest = _split_by_file(spark, sf001, source)
    first.coalesce(3).write.mode("append").parquet(str(source))
    tables = {"trip_lines": str(source)}
    out = str(tmp_path / "clean")
    earn = str(tmp_path / "earn")
    streams.stream_clean_trips(spark, tables, out=out)
    streams.stream_driver_earnings(spark, tables, out=earn)
    rest.coalesce(4).write.mode("append").parquet(str(source))
    got = streams.stream_clean_trips(spark, tables, out=out)
    want = trips.clean_trips(spark, sf001).select(*got.columns)
    _same(got, want, ["line_id"])
    _same(streams.stream_driver_earnings(spark, tables, out=earn),
          trips.driver_earnings_per_minute(spark, sf001), ["hack_license"])


def test_streams_read_files_folders_and_text_alike(spark, sf001, tmp_path):
    links = spark.read.parquet(f"{sf001}/category_lines.parquet")
    folder, text = str(tmp_path / "parts.parquet"), str(tmp_path / "links.txt")
    links.repartition(3).write.parquet(folder)
    links.select("value").repartition(2).write.option("compression", "bzip2").text(text)
    want = streams.stream_category_counts(spark, sf001, out=str(tmp_path / "one"))
    for i, path in enumerate((folder, text)):
        got = streams.stream_category_counts(spark, {"category_lines": path}, out=str(tmp_path / f"many{i}"))
        _same(got, want, ["category"])


def test_many_small_files_are_read_in_few_batches(spark, sf001, tmp_path):
    links = spark.read.parquet(f"{sf001}/category_lines.parquet")
    folder, out = str(tmp_path / "parts.parquet"), tmp_path / "counts"
    links.repartition(20).write.parquet(folder)
    got = streams.stream_category_counts(spark, {"category_lines": folder}, out=str(out))
    assert 1 < len(list((out / "snapshots").glob("batch=*"))) <= 8
    _same(got, streams.stream_category_counts(spark, sf001, out=str(tmp_path / "one")), ["category"])


def test_upsert_ignores_a_half_written_file_list(spark, sf001, tmp_path):
    out = tmp_path / "days"
    upserts.upsert_driver_day_features(spark, sf001, out=str(out), batches=3)
    listed = out / "table" / "files" / "v=3"
    rows = spark.read.parquet(str(listed)).collect()
    assert len(rows) > 1
    # A list that broke off after its first row, as a crash might leave it.
    spark.createDataFrame(rows[:1], "file string, files long, months array<date>").coalesce(1).write.parquet(str(tmp_path / "cut"))
    shutil.copytree(tmp_path / "cut", listed, dirs_exist_ok=True)
    for part in listed.glob("*.parquet"):
        if not (tmp_path / "cut" / part.name).exists():
            part.unlink()
    again = upserts.upsert_driver_day_features(spark, sf001, out=str(out), batches=3)
    _same(again, trips.driver_day_features(spark, sf001), ["hack_license", "day"])


def test_late_days_do_not_depend_on_the_time_zone(spark, sf001, tmp_path):
    want = streams.stream_driver_day_late(spark, sf001, out=str(tmp_path / "utc"))
    want = [tuple(r) for r in want.orderBy("hack_license", "day").collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = streams.stream_driver_day_late(spark, sf001, out=str(tmp_path / "new_york"))
        got = [tuple(r) for r in got.orderBy("hack_license", "day").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[:2] + r[4:5] for r in got] == [r[:2] + r[4:5] for r in want] and want


def test_restarted_streams_keep_their_index_and_model(spark, sf001, tmp_path):
    for job, key, fitted in (
        (streams.stream_knn_queries, ["query_id", "category"], "index/vectors"),
        (streams.stream_classify_documents, ["doc_id"], "weights"),
    ):
        out = tmp_path / job.__name__
        first = job(spark, sf001, out=str(out))
        files = sorted(p.name for p in (out / fitted).iterdir())
        rows = first.collect()
        again = job(spark, sf001, out=str(out))
        assert sorted(p.name for p in (out / fitted).iterdir()) == files and rows
        ok, why = rows_match(again.collect(), [tuple(r) for r in rows], again.columns, key)
        assert ok, why


def test_live_shifts_close_early_and_do_not_depend_on_batches(spark, sf001, tmp_path):
    source = tmp_path / "deliveries"
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    tables, out = {"trip_lines": str(source)}, str(tmp_path / "live")
    lines.filter(F.col("line_id") <= middle).coalesce(1).write.mode("append").parquet(str(source))
    streams.stream_driver_shifts(spark, tables, out=out)
    closed = spark.read.parquet(out + "/closed").count()
    assert closed > 0 and spark.read.parquet(out + "/late").count() > 0
    # Later deliveries, two files in the wrong order among them.
    lines.filter(F.col("line_id") > middle).repartitionByRange(3, F.desc("line_id")).write.mode("append").parquet(str(source))
    got = streams.stream_driver_shifts(spark, tables, out=out)
    assert spark.read.parquet(out + "/clock").count() == 4
    _same(got, streams.stream_driver_shifts(spark, sf001, out=str(tmp_path / "whole")), ["hack_license", "shift_start"])
    _same(streams.stream_driver_shifts(spark, tables, out=out), got, ["hack_license", "shift_start"])
