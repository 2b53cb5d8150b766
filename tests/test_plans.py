"""Plan shapes that matter at scale."""


import pytest
from klimspark.plans import jobs
from klimspark.plans import reports as P
from klimspark.sources import tables as TB

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
NO_WRITE = [
    "coldest_years_ranked", "monthly_warm_histogram", "station_monthly_climate_summary", "regional_monthly_temperature",
    "station_data_coverage", "unknown_station_readings", "duplicate_readings_report", "enrich_readings_with_stations",
    "nearest_stations", "target_history_pairs", "forecast_sum_kernel", "forecast_product_kernel", "forecast_grid_map",
    "warm_spells", "station_record_gaps", "monthly_temperature_quantiles_approx",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_WRITE)
def test_no_python_worker_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(P.yearly_min_temperature(TB.temperature(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "GreaterThanOrEqual(obs_date,1950-01-01)" in scan and "LessThanOrEqual(obs_date,2014-12-31)" in scan
    assert "ReadSchema: struct<obs_date:date,value:double>" in scan


def test_membership_is_a_semi_join_below_the_aggregate(spark, small_dir):
    df = P.regional_monthly_precip(TB.precipitation(spark, small_dir), TB.regional_stations(spark, small_dir))
    plan = _plan(df)
    assert "LeftSemi" in plan
    assert plan.index("LeftSemi") > plan.index("partial_sum")


def test_screens_aggregate_before_joining(spark, small_dir):
    df = P.screen_by_daily_precip(TB.temperature(spark, small_dir), TB.precipitation(spark, small_dir))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert plan.index("Aggregate", join_at) > join_at




@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_from_shared_station_day_tables_equal_direct_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    temp, precip = TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir)
    members = TB.regional_stations(spark, data_dir)
    partials = P.station_day_partials(temp)
    pairs = [
        (P.yearly_min_temperature(temp), P.yearly_extreme_of(partials, "min")),
        (P.yearly_max_temperature(temp), P.yearly_extreme_of(partials, "max")),
        (P.monthly_warm_readings(temp), P.monthly_warm_readings_of(partials)),
        (P.monthly_warm_stations(temp), P.monthly_warm_stations_of(partials)),
        (P.monthly_midrange_mean(temp), P.monthly_midrange_mean_of(partials)),
        (P.screen_by_daily_precip(temp, precip).orderBy("station_id"),
         P.screen_by_daily_precip_of(partials, P.station_day_precip(precip)).orderBy("station_id")),
        (P.regional_monthly_precip(precip, members).orderBy("year_month"),
         P.regional_monthly_precip_of(P.station_day_precip(precip), members).orderBy("year_month")),
    ]
    for direct, derived in pairs:
        assert [(f.name, f.dataType) for f in derived.schema] == [(f.name, f.dataType) for f in direct.schema]
        assert derived.collect() == direct.collect()


ONE_SCAN = [
    "station_monthly_climate_summary", "station_monthly_temperature_anomaly", "station_monthly_precip_anomaly",
    "station_yearly_climate_indices", "station_yearly_precip_indices", "station_temperature_trend",
    "forecast_backtest", "kernel_bandwidth_search",
]


@pytest.mark.parametrize("name", ONE_SCAN)
def test_each_readings_table_is_scanned_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    counts = [sum(table in line for line in scans)
              for table in ("temperature_readings.parquet", "precipitation_readings.parquet")]
    assert max(counts) == 1, counts
