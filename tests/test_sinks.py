"""Writers: ordered single files, text lines, catalog rebuild, report reruns."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.plans import jobs
from klimspark.plans import reports as P
from klimspark.sources import sinks
from klimspark.sources import tables as TB


def test_single_file_keeps_the_order(spark, scratch):
    df = spark.range(0, 1000, numPartitions=8).select((F.col("id") * 7 % 1000).alias("k"))
    path = sinks.write_single_file(df, f"{scratch}/report", [F.col("k").desc()])
    assert len(glob.glob(f"{path}/part-*")) == 1
    back = sinks.read_single_file(spark, path, df.schema).collect()
    assert [r.k for r in back] == list(range(999, -1, -1))


def test_text_lines_round_trip_nulls(spark, scratch):
    df = spark.createDataFrame([("a", 1.5, None), ("b", None, 3)], "s string, x double, n int")
    path = sinks.write_text_lines(df, f"{scratch}/lines", df.columns)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["a;1.5;", "b;;3"]


def test_rebuild_replaces_instead_of_appending(spark, small_dir, scratch):
    for _ in range(2):
        table = jobs.rebuild_readings_table(spark, small_dir, out_dir=f"{scratch}/t", name="readings_rebuild_check")
    assert table.count() == TB.temperature(spark, small_dir).count()
    assert table.schema == schemas.READINGS


def test_report_rerun_leaves_one_copy(spark, small_dir, scratch):
    out = f"{scratch}/yearly"
    jobs.yearly_min_temperature(spark, small_dir, out_dir=out)
    again = jobs.yearly_min_temperature(spark, small_dir, out_dir=out)
    assert len(glob.glob(f"{out}/part-*")) == 1
    assert again.count() == P.yearly_min_temperature(TB.temperature(spark, small_dir)).count()


def test_day_profile_files(spark, small_dir, scratch):
    out = f"{scratch}/profile"
    jobs.forecast_day_profile(spark, small_dir, out_dir=out)
    for kernel in ("sum", "product"):
        lines = [r.value for r in spark.read.text(f"{out}/kernel={kernel}").collect()]
        assert [line.split(" ")[0] for line in lines] == [f"{h:02d}:00:00" for h in range(24, 3, -2)]


def test_warm_spells_and_gaps_on_hand_rows(spark):
    d = dt.date(2000, 7, 1)
    rows = [("1", d + dt.timedelta(days=i), "12:00:00", v, "G", dt.datetime(2001, 1, 1))
            for i, v in enumerate([21.0, 22.0, 25.0, 19.0, 21.0, 21.0, 23.0, 24.0])]
    rows += [("1", d + dt.timedelta(days=2), "13:00:00", float("nan"), "G", dt.datetime(2001, 1, 1)),
             ("1", d + dt.timedelta(days=30), "12:00:00", 5.0, "G", dt.datetime(2001, 1, 1))]
    temp = spark.createDataFrame(rows, schemas.READINGS)
    spells = sorted(tuple(r) for r in P.warm_spells(temp).collect())
    assert spells == [("1", d, d + dt.timedelta(days=2), 3, 25.0),
                      ("1", d + dt.timedelta(days=4), d + dt.timedelta(days=7), 4, 24.0)]
    gaps = [tuple(r) for r in P.station_record_gaps(temp).collect()]
    assert gaps == [("1", d + dt.timedelta(days=8), d + dt.timedelta(days=29), 22)]


def test_all_reports_write_one_file_per_report(spark, small_dir, scratch):
    out = f"{scratch}/reports"
    counts = {r.report: r.row_count for r in jobs.all_reports(spark, small_dir, out_dir=out).collect()}
    assert len(counts) == 8
    for name in counts:
        if name == "forecast_day_profile":
            assert len(glob.glob(f"{out}/{name}/kernel=*/part-*")) == 2
        else:
            assert len(glob.glob(f"{out}/{name}/part-*")) == 1, name
