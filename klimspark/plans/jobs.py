"""Job entry points: one function per job, each taking a session and the
folder that holds the tables (``<data_dir>/<table>.parquet``).

Jobs that produce a report file write it under ``out_dir`` (by default a new
folder in the cluster's shared checkpoint location) and return the written
report read back, so what a caller collects is exactly what was saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from klimspark import schemas
from klimspark.operators import quality as Q
from klimspark.operators import readings as R
from klimspark.operators import stations as S
from klimspark.plans import climate as CL
from klimspark.plans import forecast as K
from klimspark.plans import reports as P
from klimspark.session import shared_root, work_path
from klimspark.sources import feed as FEED
from klimspark.sources import sinks
from klimspark.sources import tables as TB


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_path(spark, name)


def _lasting(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A folder that stays the same from run to run, so a rerun replaces its output."""
    return out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/klimspark/{name}"


def _saved_report(spark: SparkSession, df: DataFrame, path: str, order=None) -> DataFrame:
    """Write an ordered report as one file and return it read back."""
    schema = df.schema
    sinks.write_single_file(df, path, order)
    return sinks.read_single_file(spark, path, schema)


def _saved_lines(spark: SparkSession, df: DataFrame, path: str, order=None) -> DataFrame:
    """Write a report as one file of delimited text lines (one per row) and
    return the lines parsed back.  Reports are aggregates bounded by the
    number of stations and months, so a single file stays small."""
    schema = df.schema
    sinks.write_text_lines(df, path, df.columns, order=order, single_file=True)
    return sinks.read_single_file(spark, path, schema, header=False)


# ------------------------------------------------------------------ reports

def yearly_min_temperature(spark, data_dir, out_dir=None, partials=None):
    """Lowest usable temperature per year, 1950-2014, saved as one file by year.
    ``partials`` (``reports.station_day_partials``) replaces the scan."""
    df = (P.yearly_min_temperature(TB.temperature(spark, data_dir)) if partials is None
          else P.yearly_extreme_of(partials, "min"))
    return _saved_report(spark, df, _out(spark, out_dir, "yearly_min_temperature"), ["year"])


def yearly_max_temperature(spark, data_dir, out_dir=None, partials=None):
    """Highest usable temperature per year, 1950-2014, saved as one file by year.
    ``partials`` (``reports.station_day_partials``) replaces the scan."""
    df = (P.yearly_max_temperature(TB.temperature(spark, data_dir)) if partials is None
          else P.yearly_extreme_of(partials, "max"))
    return _saved_report(spark, df, _out(spark, out_dir, "yearly_max_temperature"), ["year"])


def coldest_years_ranked(spark, data_dir):
    """The twenty coldest years by lowest reading."""
    return P.coldest_years_ranked(TB.temperature(spark, data_dir))


def hottest_years_ranked(spark, data_dir):
    """The twenty hottest years by highest reading."""
    return P.hottest_years_ranked(TB.temperature(spark, data_dir))


def monthly_warm_readings(spark, data_dir, out_dir=None, partials=None):
    """Readings above 10 degrees per month, 1950-2014, saved in report order.
    ``partials`` (``reports.station_day_partials``) replaces the scan."""
    df = (P.monthly_warm_readings(TB.temperature(spark, data_dir)) if partials is None
          else P.monthly_warm_readings_of(partials))
    order = [F.col("n").desc(), "year", "month"]
    return _saved_report(spark, df, _out(spark, out_dir, "monthly_warm_readings"), order)


def monthly_warm_stations(spark, data_dir, out_dir=None, partials=None):
    """Distinct warm stations per month, 1950-2014, saved in report order.
    ``partials`` (``reports.station_day_partials``) replaces the scan."""
    df = (P.monthly_warm_stations(TB.temperature(spark, data_dir)) if partials is None
          else P.monthly_warm_stations_of(partials))
    order = [F.col("n").desc(), "year", "month"]
    return _saved_report(spark, df, _out(spark, out_dir, "monthly_warm_stations"), order)


def monthly_warm_stations_approx(spark, data_dir):
    """HyperLogLog estimate of the warm stations per month."""
    return P.monthly_warm_stations_approx(TB.temperature(spark, data_dir))


def monthly_warm_histogram(spark, data_dir):
    """Frequency of each warm value per month."""
    return P.monthly_warm_histogram(TB.temperature(spark, data_dir))


def distinct_station_months(spark, data_dir):
    """Distinct (year, month, station) with a warm reading."""
    return P.distinct_station_months(TB.temperature(spark, data_dir))


def monthly_midrange_mean(spark, data_dir, out_dir=None, partials=None):
    """Mean of daily midranges per station and month, 1960-2014, saved in order.
    ``partials`` (``reports.station_day_partials``) replaces the scan."""
    df = (P.monthly_midrange_mean(TB.temperature(spark, data_dir)) if partials is None
          else P.monthly_midrange_mean_of(partials))
    order = [F.col("mean").desc(), "year", "month", "station_id"]
    return _saved_report(spark, df, _out(spark, out_dir, "monthly_midrange_mean"), order)


def monthly_midrange_mean_rounded(spark, data_dir, out_dir=None):
    """Rounded monthly midrange means written as delimited text lines."""
    df = P.monthly_midrange_mean_rounded(TB.temperature(spark, data_dir))
    order = [F.col("year").desc(), F.col("month").desc(), F.col("station_id").desc()]
    return _saved_lines(spark, df, _out(spark, out_dir, "monthly_midrange_mean_rounded"), order)


def monthly_reading_mean(spark, data_dir, out_dir=None):
    """Plain monthly mean per station, 1960-2014, saved in order."""
    df = P.monthly_reading_mean(TB.temperature(spark, data_dir))
    order = [F.col("station_id").desc(), F.col("year").desc(), F.col("month").desc()]
    return _saved_report(spark, df, _out(spark, out_dir, "monthly_reading_mean"), order)


def top_warmest_station_months(spark, data_dir):
    """The ten warmest station-months by mean daily midrange."""
    return P.top_warmest_station_months(TB.temperature(spark, data_dir))


def screen_by_daily_precip(spark, data_dir, out_dir=None, partials=None, precip_days=None):
    """Stations in the closed temperature and daily-precipitation bands, as text lines.
    ``partials`` (``reports.station_day_partials``) and ``precip_days``
    (``reports.station_day_precip``) replace the scans."""
    if partials is None:
        df = P.screen_by_daily_precip(TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir))
    else:
        if precip_days is None:
            precip_days = P.station_day_precip(TB.precipitation(spark, data_dir))
        df = P.screen_by_daily_precip_of(partials, precip_days)
    return _saved_lines(spark, df, _out(spark, out_dir, "screen_by_daily_precip"), ["station_id"])


def screen_by_total_precip(spark, data_dir, out_dir=None):
    """Stations in the open temperature and total-precipitation bands, saved in order."""
    df = P.screen_by_total_precip(TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir))
    return _saved_report(spark, df, _out(spark, out_dir, "screen_by_total_precip"), [F.col("station_id").desc()])


def screen_by_reading_precip(spark, data_dir, out_dir=None):
    """Stations in the open temperature and single-reading bands, saved in order."""
    df = P.screen_by_reading_precip(TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir))
    return _saved_report(spark, df, _out(spark, out_dir, "screen_by_reading_precip"), [F.col("station_id").desc()])


def station_max_temp_band_closed(spark, data_dir):
    return P.station_max_temp_band(TB.temperature(spark, data_dir), inclusive=True)


def station_max_temp_band_open(spark, data_dir):
    return P.station_max_temp_band(TB.temperature(spark, data_dir), inclusive=False)


def regional_monthly_precip(spark, data_dir, out_dir=None, precip_days=None):
    """Regional mean monthly precipitation (members counted once), as text lines.
    ``precip_days`` (``reports.station_day_precip``) replaces the scan."""
    members = TB.regional_stations(spark, data_dir)
    df = (P.regional_monthly_precip(TB.precipitation(spark, data_dir), members) if precip_days is None
          else P.regional_monthly_precip_of(precip_days, members))
    return _saved_lines(spark, df, _out(spark, out_dir, "regional_monthly_precip"), ["year", "month"])


def regional_monthly_precip_joined(spark, data_dir, out_dir=None):
    """Regional mean monthly precipitation with list rows as weights, saved in order."""
    df = P.regional_monthly_precip_joined(TB.precipitation(spark, data_dir), TB.regional_stations(spark, data_dir))
    order = [F.col("year").desc(), F.col("month").desc()]
    return _saved_report(spark, df, _out(spark, out_dir, "regional_monthly_precip_joined"), order)


def regional_monthly_temperature(spark, data_dir):
    return P.regional_monthly_temperature(TB.temperature(spark, data_dir), TB.regional_stations(spark, data_dir))


def station_daily_precip_totals(spark, data_dir):
    return P.station_daily_precip_totals(TB.precipitation(spark, data_dir))


def station_monthly_precip_totals(spark, data_dir):
    return P.station_monthly_precip_totals(TB.precipitation(spark, data_dir))


def station_total_precip(spark, data_dir):
    return P.station_total_precip(TB.precipitation(spark, data_dir))


def station_max_daily_precip(spark, data_dir):
    return P.station_max_daily_precip(TB.precipitation(spark, data_dir))


def station_daily_extremes(spark, data_dir):
    return P.station_daily_extremes(TB.temperature(spark, data_dir))


def daily_midrange(spark, data_dir):
    return P.daily_midrange(TB.temperature(spark, data_dir))


def station_temperature_extremes(spark, data_dir):
    return P.station_temperature_extremes(TB.temperature(spark, data_dir))


def readings_per_station_month(spark, data_dir):
    return P.readings_per_station_month(TB.temperature(spark, data_dir))


def station_monthly_climate_summary(spark, data_dir):
    return P.station_monthly_climate_summary(TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir))


def station_monthly_temperature_anomaly(spark, data_dir):
    return P.station_monthly_temperature_anomaly(TB.temperature(spark, data_dir))


def monthly_temperature_quantiles_approx(spark, data_dir):
    return P.monthly_temperature_quantiles_approx(TB.temperature(spark, data_dir))


def station_data_coverage(spark, data_dir):
    return P.station_data_coverage(TB.temperature(spark, data_dir), TB.stations(spark, data_dir))


def unknown_station_readings(spark, data_dir):
    return P.unknown_station_readings(
        TB.temperature(spark, data_dir), TB.precipitation(spark, data_dir), TB.stations(spark, data_dir)
    )


def reading_quality_summary(spark, data_dir):
    return Q.reading_quality_summary(TB.temperature(spark, data_dir))


def duplicate_readings_report(spark, data_dir):
    return Q.duplicate_keys(TB.temperature(spark, data_dir))


# --------------------------------------------------------- row-level views

def readings_between_years(spark, data_dir):
    return R.between_years(TB.temperature(spark, data_dir), 1950, 2014)


def warm_readings(spark, data_dir):
    return R.above(R.between_years(TB.temperature(spark, data_dir), 1950, 2014), 10.0)


def history_before_date(spark, data_dir):
    return R.before(TB.temperature(spark, data_dir), K.TARGET_DATE)


def sample_readings(spark, data_dir):
    return R.sample(TB.temperature(spark, data_dir), 0.01, seed=42)


def preview_readings(spark, data_dir):
    return R.preview(TB.temperature(spark, data_dir), 20)


def readings_with_calendar(spark, data_dir):
    return R.with_calendar(TB.temperature(spark, data_dir))


def enrich_readings_with_stations(spark, data_dir):
    return S.enrich_with_stations(TB.temperature(spark, data_dir), TB.stations(spark, data_dir))


def region_readings(spark, data_dir):
    return S.restrict_to_stations(TB.precipitation(spark, data_dir), TB.regional_stations(spark, data_dir))


def load_region_station_ids(spark, data_dir):
    return S.member_ids(TB.regional_stations(spark, data_dir))


# ------------------------------------------------------------ SQL surface

# Highest usable temperature of the whole table, asked in SQL.
GLOBAL_MAX_TEMPERATURE_SQL = """
SELECT MAX(value) AS max_value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value)
"""

# Default question for the ad hoc SQL job: usable readings, mean temperature
# and precipitation total per station name and year.
AD_HOC_DEFAULT_SQL = """
WITH t AS (
  SELECT station_id, year(obs_date) AS year, COUNT(*) AS n_temperature, AVG(value) AS mean_temperature
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY station_id, year(obs_date)
), p AS (
  SELECT station_id, year(obs_date) AS year, SUM(value) AS total_precipitation
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY station_id, year(obs_date)
), s AS (
  SELECT station_id, MIN(trim(name)) AS name,
         EXISTS(SELECT 1 FROM regional_stations r WHERE r.station_id = st.station_id) AS in_region
  FROM stations st GROUP BY station_id
)
SELECT t.station_id, s.name, s.in_region, t.year, t.n_temperature, t.mean_temperature, p.total_precipitation
FROM t LEFT JOIN p ON t.station_id = p.station_id AND t.year = p.year
LEFT JOIN s ON t.station_id = s.station_id
"""


def run_sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """Register the readings and station tables under their names and run SQL."""
    TB.register_views(spark, data_dir)
    return spark.sql(text)


def sql_global_max_temperature(spark, data_dir):
    return run_sql(spark, data_dir, GLOBAL_MAX_TEMPERATURE_SQL)


def ad_hoc_sql_over_readings(spark, data_dir, text: str = AD_HOC_DEFAULT_SQL):
    return run_sql(spark, data_dir, text)


# -------------------------------------------------------- tables and cleanup

READINGS_TABLE = "klimspark_temperature_readings"


def rebuild_readings_table(spark, data_dir, out_dir=None, name: str = READINGS_TABLE):
    """Drop and reload the temperature readings as a catalog table."""
    path = _lasting(spark, out_dir, name)
    return sinks.rebuild_table(spark, TB.temperature(spark, data_dir), name, path)


def deduplicate_readings(spark, data_dir, out_dir=None):
    """Exact repeated reading rows removed, written as a readings table."""
    path = _out(spark, out_dir, "deduplicated_readings")
    sinks.write_parquet(Q.deduplicate(TB.temperature(spark, data_dir)), path)
    return spark.read.schema(schemas.READINGS).parquet(path)


def validate_stations(spark, data_dir, out_dir=None):
    """Stations with identical repeats collapsed; conflicting numbers written
    to a reject folder with their row counts."""
    valid, rejects = Q.validate_stations(TB.stations(spark, data_dir))
    base = _out(spark, out_dir, "validated_stations")
    sinks.write_parquet(rejects, f"{base}/rejects")
    sinks.write_parquet(valid, f"{base}/stations")
    return spark.read.schema(schemas.STATIONS).parquet(f"{base}/stations")


# ------------------------------------------------------------------ ingest

def _split_once(parsed: DataFrame, columns: list[str], base: str) -> None:
    """Write valid rows and quarantined lines in one pass over the feed:
    one table partitioned by ``status``; ``status=valid`` is the typed table
    and ``status=quarantine`` holds line_id, the raw line and the reason."""
    bad = F.col("reason").isNotNull()
    out = parsed.select(
        *[F.when(~bad, F.col(c)).alias(c) if c != "line_id" else F.col(c) for c in columns],
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias("status"),
    )
    sinks.write_parquet(out, base, partition_by=["status"])


def _ingest_readings(spark, data_dir, feed_name, out_dir, name):
    base = _out(spark, out_dir, name)
    lines = FEED.feed_of(TB.feed_lines(spark, data_dir), feed_name)
    _split_once(FEED.parse_reading_lines(lines), FEED.READING_OUTPUT, base)
    return TB.read_or_empty(spark, f"{base}/status=valid", schemas.PARSED_READINGS)


def ingest_temperature_lines(spark, data_dir, out_dir=None):
    """Parse temperature feed lines; typed rows to a table, the rest to quarantine."""
    return _ingest_readings(spark, data_dir, schemas.TEMPERATURE_FEED, out_dir, "ingest_temperature")


def ingest_precipitation_lines(spark, data_dir, out_dir=None):
    """Parse precipitation feed lines; typed rows to a table, the rest to quarantine."""
    return _ingest_readings(spark, data_dir, schemas.PRECIPITATION_FEED, out_dir, "ingest_precipitation")


_PARSED_STATIONS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def ingest_station_lines(spark, data_dir, out_dir=None):
    """Parse station list lines; typed rows to a table, the rest to quarantine."""
    base = _out(spark, out_dir, "ingest_stations")
    lines = FEED.feed_of(TB.feed_lines(spark, data_dir), schemas.STATIONS_FEED)
    _split_once(FEED.parse_station_lines(lines), FEED.STATION_OUTPUT, base)
    return TB.read_or_empty(spark, f"{base}/status=valid", _PARSED_STATIONS)


# --------------------------------------------------------------- distances

def station_distances(spark, data_dir, out_dir=None):
    """Distance of every positioned station to the standard place; stations
    left out for missing or conflicting coordinates are written aside."""
    stations = TB.stations(spark, data_dir)
    sinks.write_parquet(S.position_rejects(stations), f"{_out(spark, out_dir, 'position_rejects')}")
    return S.station_distances(stations, *K.PLACE).select("station_id", "distance_km")


def stations_within_radius(spark, data_dir, radius_km: float = 50.0):
    dist = S.station_distances(TB.stations(spark, data_dir), *K.PLACE)
    return dist.where(F.col("distance_km") <= radius_km).select("station_id", "distance_km")


def nearest_stations(spark, data_dir, k: int = 5):
    positions = S.station_positions(TB.stations(spark, data_dir))
    return S.nearest_stations(TB.forecast_targets(spark, data_dir), positions, k)


def readings_with_distance(spark, data_dir, out_dir=None):
    """Readings with their station's distance to the standard place; the
    readings dropped per unknown or unpositioned station are written aside."""
    temp, stations = TB.temperature(spark, data_dir), TB.stations(spark, data_dir)
    dist = S.station_distances(stations, *K.PLACE)
    sinks.write_parquet(S.dropped_by_station(temp, dist, stations), _out(spark, out_dir, "distance_drops"))
    return S.attach_distance(temp, dist).select(*schemas.READING_COLUMNS, "distance_km")


# --------------------------------------------------------------- forecasts

def kernel_history_features(spark, data_dir, out_dir=None):
    """History table of the standard forecast; readings dropped for stations
    without a position are counted and written aside."""
    temp, stations = TB.temperature(spark, data_dir), TB.stations(spark, data_dir)
    sinks.write_parquet(K.history_drops(temp, stations), _out(spark, out_dir, "history_drops"))
    return K.history_features(temp, stations)


def kernel_weights(spark, data_dir):
    temp, stations = TB.temperature(spark, data_dir), TB.stations(spark, data_dir)
    return K.with_weights(K.history_features(temp, stations), 43200)


def target_history_pairs(spark, data_dir):
    return K.target_history_pairs(
        TB.temperature(spark, data_dir), TB.stations(spark, data_dir), TB.forecast_targets(spark, data_dir)
    )


def forecast_sum_kernel(spark, data_dir, bandwidths=K.BANDWIDTHS):
    return K.forecast_targets_table(
        TB.temperature(spark, data_dir), TB.stations(spark, data_dir), TB.forecast_targets(spark, data_dir), "sum", bandwidths
    )


def forecast_product_kernel(spark, data_dir, bandwidths=K.BANDWIDTHS):
    return K.forecast_targets_table(
        TB.temperature(spark, data_dir), TB.stations(spark, data_dir), TB.forecast_targets(spark, data_dir), "product", bandwidths
    )


def forecast_day_profile(spark, data_dir, out_dir=None, place=K.PLACE, target_date=K.TARGET_DATE,
                         times=K.PROFILE_TIMES, bandwidths=K.BANDWIDTHS):
    """Both kernels at several times of one day and place (latitude, longitude);
    one text file per kernel with 'HH:mm:ss prediction' lines, time descending.
    ``bandwidths`` are kilometres, days and seconds."""
    path = _out(spark, out_dir, "forecast_day_profile")
    # Computed once: the lines are written from the checkpointed forecasts,
    # and the same rows are returned.
    df = K.day_profile(TB.temperature(spark, data_dir), TB.stations(spark, data_dir), place, target_date, times, bandwidths).checkpoint()
    lines = df.select(
        "kernel",
        F.concat_ws(" ", "target_time", F.coalesce(F.col("prediction").cast("string"), F.lit(""))).alias("value"),
        "target_time",
    )
    (
        lines.repartition(1).sortWithinPartitions("kernel", F.col("target_time").desc())
        .select("kernel", "value").write.mode("overwrite").partitionBy("kernel").text(path)
    )
    return df


def forecast_grid_map(spark, data_dir, target_date=K.TARGET_DATE, target_time="12:00:00", bandwidths=K.BANDWIDTHS):
    return K.grid_map(TB.temperature(spark, data_dir), TB.stations(spark, data_dir), target_date, target_time, bandwidths=bandwidths)


def forecast_backtest(spark, data_dir):
    return K.backtest(TB.temperature(spark, data_dir), TB.stations(spark, data_dir))


def kernel_bandwidth_search(spark, data_dir):
    return K.bandwidth_search(TB.temperature(spark, data_dir), TB.stations(spark, data_dir))


# -------------------------------------------------------------- all reports

# Standard reports derived from the shared station-day tables, with the
# tables each takes.
FROM_PARTIALS = {
    "yearly_min_temperature": ("partials",),
    "yearly_max_temperature": ("partials",),
    "monthly_warm_readings": ("partials",),
    "monthly_warm_stations": ("partials",),
    "monthly_midrange_mean": ("partials",),
    "screen_by_daily_precip": ("partials", "precip_days"),
    "regional_monthly_precip": ("precip_days",),
}

STANDARD_REPORTS = [
    "yearly_min_temperature",
    "yearly_max_temperature",
    "monthly_warm_readings",
    "monthly_warm_stations",
    "monthly_midrange_mean",
    "screen_by_daily_precip",
    "regional_monthly_precip",
    "forecast_day_profile",
]


def all_reports(spark, data_dir, out_dir=None, parallelism: int = 4):
    """Run the standard reports, each written to its own folder under
    ``out_dir`` (overwritten on a rerun), and return their row counts.

    The yearly extremes, the two monthly warm counts, the monthly midrange
    means and the temperature side of the station screen are derived from
    one checkpointed per-station-day partial table, and the screen's
    precipitation side and the regional means from one checkpointed table
    of daily precipitation totals, so each readings table is scanned once
    for these seven reports.  The reports are independent,
    so they are submitted from a small thread pool: Spark runs their jobs
    side by side and the short stages of one report fill executors that
    another leaves idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    base = _lasting(spark, out_dir, "reports")
    jobs = globals()
    shared_root(spark)
    partials = P.station_day_partials(TB.temperature(spark, data_dir)).checkpoint()
    precip_days = P.station_day_precip(TB.precipitation(spark, data_dir)).checkpoint()
    shared = {"partials": partials, "precip_days": precip_days}

    def run(name):
        extra = {key: shared[key] for key in FROM_PARTIALS.get(name, ())}
        return name, jobs[name](spark, data_dir, out_dir=f"{base}/{name}", **extra).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, STANDARD_REPORTS))
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def warm_spells(spark, data_dir):
    """Runs of three or more consecutive days above 20 degrees per station."""
    return P.warm_spells(TB.temperature(spark, data_dir))


def station_record_gaps(spark, data_dir):
    """Runs of seven or more days without a usable reading per station."""
    return P.station_record_gaps(TB.temperature(spark, data_dir))


def station_monthly_precip_anomaly(spark, data_dir):
    """Monthly precipitation totals against each station's 1961-1990 normal."""
    return P.station_monthly_precip_anomaly(TB.precipitation(spark, data_dir))


def station_yearly_climate_indices(spark, data_dir):
    """Frost, ice and summer days, tropical nights and growing degree days
    per station and year."""
    return P.station_yearly_climate_indices(TB.temperature(spark, data_dir))


def station_yearly_precip_indices(spark, data_dir):
    """Wet and heavy precipitation days, highest daily total, wet-day total
    and mean wet-day total per station and year."""
    return P.station_yearly_precip_indices(TB.precipitation(spark, data_dir))


def dry_spells(spark, data_dir):
    """Runs of five or more consecutive reported days below 1 mm per station."""
    return P.dry_spells(TB.precipitation(spark, data_dir))


def station_temperature_trend(spark, data_dir):
    """Trend of each station's monthly temperature anomalies, degrees per decade."""
    return P.station_temperature_trend(TB.temperature(spark, data_dir))


# ------------------------------------------------------- long-term climate

def _anomalies(spark, data_dir):
    """Monthly anomalies of every station, kept in the shared folder, since several steps read them."""
    shared_root(spark)
    return CL.station_anomalies(TB.temperature(spark, data_dir)).checkpoint()


def network_temperature_index(spark, data_dir):
    """One monthly temperature anomaly for the whole network, weighted by area."""
    return CL.network_index(_anomalies(spark, data_dir), S.station_positions(TB.stations(spark, data_dir)))


def station_break_detection(spark, data_dir):
    """The most likely year in which each station's record shifted against the network."""
    return CL.station_breaks(_anomalies(spark, data_dir), S.station_positions(TB.stations(spark, data_dir)))


def homogenized_monthly_temperature(spark, data_dir, critical: float = 8.5):
    """Each station's monthly means with the shift at its record's break removed."""
    anomalies = _anomalies(spark, data_dir)
    breaks = CL.station_breaks(anomalies, S.station_positions(TB.stations(spark, data_dir)))
    return CL.homogenized_means(anomalies, breaks, critical)


def station_robust_trend(spark, data_dir):
    """Which stations have warmed or cooled beyond chance, and their median slope in degrees per decade."""
    return CL.robust_trends(CL.station_anomalies(TB.temperature(spark, data_dir)))


def precipitation_return_levels(spark, data_dir):
    """Daily precipitation that each station should expect once in 10, 50 and 100 years."""
    return CL.return_levels(TB.precipitation(spark, data_dir))


def filled_readings(spark, data_dir, gap_hours: int = 12):
    """Hourly temperatures of every station, with short gaps between readings filled."""
    return CL.filled_hours(TB.temperature(spark, data_dir), gap_hours)


def temperature_quantiles_any_period(spark, data_dir, out_dir=None, periods=CL.NORMAL_PERIODS):
    """Temperature percentiles per period, station and calendar month, from stored monthly summaries.

    The summaries are written once; ``climate.quantiles_of`` answers other
    periods and station groups from the same table.
    """
    path = _out(spark, out_dir, "month_summaries")
    sinks.write_parquet(CL.month_summaries(TB.temperature(spark, data_dir)), path)
    return CL.period_quantiles(spark.read.parquet(path), periods)


def suspect_temperature_readings(spark, data_dir):
    """Readings far outside their station's usual range for the time of year."""
    return CL.suspect_readings(TB.temperature(spark, data_dir))


def station_cross_validation(spark, data_dir, first=dt.date(2013, 6, 1), last=dt.date(2013, 6, 30), bandwidths=K.BANDWIDTHS):
    """How well both kernels predict each station's June 2013 readings from the other stations' earlier ones."""
    return K.cross_validate(TB.temperature(spark, data_dir), TB.stations(spark, data_dir), first, last, bandwidths)


def regional_heat_events(spark, data_dir, above: float = 25.0, reach_km: float = 100.0, days: int = 1):
    """Heat events across the network: their extent, duration and peak."""
    positions = S.station_positions(TB.stations(spark, data_dir))
    return CL.heat_events(TB.temperature(spark, data_dir), positions, above, reach_km, days)


def monthly_mean_revisions(spark, data_dir, published_day: int = 10):
    """How far each station's monthly mean was revised after it was first published."""
    return CL.mean_revisions(TB.temperature(spark, data_dir), published_day)
