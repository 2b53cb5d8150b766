"""SQL over the registered tables, and the preview."""

from pyspark.sql import functions as F

from klimspark.operators import readings as R
from klimspark.plans import jobs
from klimspark.sources import tables as TB


def test_user_sql_runs_over_named_tables(spark, odd_dir):
    text = "SELECT station_id, COUNT(*) AS n FROM precipitation_readings GROUP BY station_id"
    got = {r.station_id: r.n for r in jobs.ad_hoc_sql_over_readings(spark, odd_dir, text).collect()}
    expected = {r.station_id: r["count"] for r in TB.precipitation(spark, odd_dir).groupBy("station_id").count().collect()}
    assert got == expected


def test_default_question_matches_a_direct_computation(spark, odd_dir):
    got = {(r.station_id, r.year): (r.n_temperature, r.total_precipitation)
           for r in jobs.ad_hoc_sql_over_readings(spark, odd_dir).collect()}
    t = R.usable(TB.temperature(spark, odd_dir)).groupBy("station_id", F.year("obs_date").alias("year")).count()
    p = R.usable(TB.precipitation(spark, odd_dir)).groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.sum("value").alias("total"))
    expected = {(r.station_id, r.year): (r["count"], r.total)
                for r in t.join(p, ["station_id", "year"], "left").collect()}
    assert got.keys() == expected.keys()
    for key, (n, total) in expected.items():
        assert got[key][0] == n
        assert (got[key][1] is None) == (total is None)
        if total is not None:
            assert abs(got[key][1] - total) <= 1e-6 * max(1.0, abs(total))


def test_global_max_in_sql(spark, odd_dir):
    got = jobs.sql_global_max_temperature(spark, odd_dir).first().max_value
    assert got == R.usable(TB.temperature(spark, odd_dir)).agg(F.max("value")).first()[0]


def test_preview_rows_are_input_rows(spark, odd_dir):
    temp = TB.temperature(spark, odd_dir)
    rows = jobs.preview_readings(spark, odd_dir).collect()
    assert len(rows) == 20
    a, b = spark.createDataFrame(rows, temp.schema).alias("a"), temp.alias("b")
    cond = None
    for c in temp.columns:
        same = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = same if cond is None else cond & same
    assert a.join(b, cond, "left_anti").count() == 0
