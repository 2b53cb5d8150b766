"""Climate reports over the readings tables.

Every report is a function of DataFrames and parameters (the defaults are
the network's standard report settings) that returns a DataFrame with
explicitly typed and named columns.  Reports with a defined order return it
sorted; writing them out is left to ``plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klimspark.functions import columns as C
from klimspark.operators import aggregates as A
from klimspark.operators import readings as R
from klimspark.operators import stations as S

WARM_THRESHOLD = 10.0
EXTREME_YEARS = (1950, 2014)
MONTHLY_MEAN_YEARS = (1960, 2014)
REGIONAL_YEARS = (1993, 2016)
TEMP_BAND = (25.0, 30.0)
PRECIP_BAND = (100.0, 200.0)
NORMAL_YEARS = (1961, 1990)


# ---------------------------------------------------------------- extremes

def yearly_extreme(temp: DataFrame, extreme: str, years=EXTREME_YEARS) -> DataFrame:
    """Lowest (``min``) or highest (``max``) usable reading per year, by year."""
    fn, name = (F.min, "min_value") if extreme == "min" else (F.max, "max_value")
    rows = R.usable(R.between_years(temp, *years))
    return (
        rows.groupBy(F.year("obs_date").alias("year"))
        .agg(fn("value").alias(name))
        .orderBy("year")
    )


def yearly_min_temperature(temp: DataFrame, years=EXTREME_YEARS) -> DataFrame:
    return yearly_extreme(temp, "min", years)


def yearly_max_temperature(temp: DataFrame, years=EXTREME_YEARS) -> DataFrame:
    return yearly_extreme(temp, "max", years)


def ranked_years(temp: DataFrame, extreme: str, k: int = 20, offset: int = 0, years=EXTREME_YEARS) -> DataFrame:
    """Years ranked coldest first (``min``) or hottest first (``max``); ties by
    year; rows ``offset+1 .. offset+k``."""
    table = yearly_extreme(temp, extreme, years)
    if extreme == "min":
        order = [F.col("min_value").asc(), F.col("year").asc()]
    else:
        order = [F.col("max_value").desc(), F.col("year").asc()]
    return R.top_k(table, order, k, offset)


def coldest_years_ranked(temp: DataFrame, k: int = 20, offset: int = 0, years=EXTREME_YEARS) -> DataFrame:
    return ranked_years(temp, "min", k, offset, years)


def hottest_years_ranked(temp: DataFrame, k: int = 20, offset: int = 0, years=EXTREME_YEARS) -> DataFrame:
    return ranked_years(temp, "max", k, offset, years)


# ------------------------------------------------------------ warm months

def _warm(temp: DataFrame, threshold: float, years) -> DataFrame:
    return A.with_year_month(R.above(R.between_years(temp, *years), threshold))


def monthly_warm_readings(temp: DataFrame, threshold: float = WARM_THRESHOLD, years=EXTREME_YEARS) -> DataFrame:
    """Readings strictly above the threshold per month; months with none are absent."""
    return (
        _warm(temp, threshold, years)
        .groupBy("year", "month")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), "year", "month")
    )


def distinct_station_months(temp: DataFrame, threshold: float = WARM_THRESHOLD, years=EXTREME_YEARS) -> DataFrame:
    """Distinct (year, month, station_id) with a reading above the threshold."""
    return _warm(temp, threshold, years).select("year", "month", "station_id").distinct()


def monthly_warm_stations(temp: DataFrame, threshold: float = WARM_THRESHOLD, years=EXTREME_YEARS) -> DataFrame:
    """Distinct stations with a warm reading per month.  Counted as a distinct
    step followed by a count, i.e. two hash aggregates that both combine on
    the map side, instead of one aggregate holding every station id per month."""
    return (
        distinct_station_months(temp, threshold, years)
        .groupBy("year", "month")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), "year", "month")
    )


def station_day_partials(temp: DataFrame, threshold: float = WARM_THRESHOLD) -> DataFrame:
    """Per (station_id, obs_date) with a usable reading, over all years: the
    lowest and highest value and ``n_warm``, the readings strictly above the
    threshold.  The yearly extremes, both monthly warm counts, the mean of
    daily midranges and the stations' highest temperature are all exact
    re-aggregations of this table (min of minima, max of maxima, sum of
    counts, distinct stations with a warm reading, midranges of the days),
    each over its own years, so a run of those reports scans the readings
    once.  The table holds at most one row per station and calendar day."""
    return R.usable(temp).groupBy("station_id", "obs_date").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.when(F.col("value") > F.lit(float(threshold)), F.lit(1))).alias("n_warm"),
    )


def yearly_extreme_of(partials: DataFrame, extreme: str, years=EXTREME_YEARS) -> DataFrame:
    """``yearly_extreme`` from ``station_day_partials``."""
    fn, name = (F.min, "min_value") if extreme == "min" else (F.max, "max_value")
    return (
        R.between_years(partials, *years)
        .groupBy(F.year("obs_date").alias("year"))
        .agg(fn(name).alias(name))
        .orderBy("year")
    )


def _warm_days(partials: DataFrame, years) -> DataFrame:
    return A.with_year_month(R.between_years(partials, *years).where(F.col("n_warm") > 0))


def monthly_warm_readings_of(partials: DataFrame, years=EXTREME_YEARS) -> DataFrame:
    """``monthly_warm_readings`` from ``station_day_partials``."""
    return (
        _warm_days(partials, years)
        .groupBy("year", "month")
        .agg(F.sum("n_warm").alias("n"))
        .orderBy(F.col("n").desc(), "year", "month")
    )


def monthly_warm_stations_of(partials: DataFrame, years=EXTREME_YEARS) -> DataFrame:
    """``monthly_warm_stations`` from ``station_day_partials``."""
    return (
        _warm_days(partials, years)
        .select("year", "month", "station_id").distinct()
        .groupBy("year", "month")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), "year", "month")
    )


def monthly_midrange_mean_of(partials: DataFrame, years=MONTHLY_MEAN_YEARS) -> DataFrame:
    """``monthly_midrange_mean`` from ``station_day_partials``."""
    span2 = C.exact("min_value") + C.exact("max_value")
    stats = (
        A.with_year_month(R.between_years(partials, *years))
        .groupBy("year", "month", "station_id")
        .agg(F.sum(span2).alias("span2_sum"), F.count("*").alias("days"))
    )
    return stats.select("year", "month", "station_id", A.midrange_mean().alias("mean")).orderBy(
        F.col("mean").desc(), "year", "month", "station_id"
    )


def station_day_precip(precip: DataFrame) -> DataFrame:
    """Exact precipitation total ``total_exact`` and usable rows ``n`` per
    (station_id, obs_date), over all years: the shared input of the station
    screen and the regional monthly means in a run of the standard reports."""
    return A.period_totals(precip, "day")


def screen_by_daily_precip_of(partials: DataFrame, precip_days: DataFrame, temp_band=TEMP_BAND,
                              precip_band=PRECIP_BAND, inclusive: bool = True) -> DataFrame:
    """``screen_by_daily_precip`` from ``station_day_partials`` and
    ``station_day_precip``."""
    t_max = partials.groupBy("station_id").agg(F.max("max_value").alias("max_temp"))
    p = precip_days.groupBy("station_id").agg(F.max("total_exact").cast("double").alias("max_daily_precip"))
    return _joined_screen(t_max, p, "max_daily_precip", temp_band, precip_band, inclusive)


def monthly_warm_stations_approx(temp: DataFrame, threshold: float = WARM_THRESHOLD, years=EXTREME_YEARS,
                                 rsd: float = 0.03) -> DataFrame:
    """HyperLogLog++ estimate of the warm stations per month: constant memory
    per month however many stations report."""
    return (
        _warm(temp, threshold, years)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("station_id", rsd).cast("long").alias("n"))
        .orderBy(F.col("n").desc(), "year", "month")
    )


def monthly_warm_histogram(temp: DataFrame, threshold: float = WARM_THRESHOLD, years=EXTREME_YEARS) -> DataFrame:
    """Frequency of each exact warm value per month."""
    return _warm(temp, threshold, years).groupBy("year", "month", "value").agg(F.count("*").alias("n"))


# --------------------------------------------------------- monthly means

def monthly_midrange_mean(temp: DataFrame, years=MONTHLY_MEAN_YEARS) -> DataFrame:
    """Mean of daily midranges per (year, month, station_id), each day once."""
    stats = A.monthly_midrange_stats(R.between_years(temp, *years))
    return stats.select("year", "month", "station_id", A.midrange_mean().alias("mean")).orderBy(
        F.col("mean").desc(), "year", "month", "station_id"
    )


def monthly_midrange_mean_rounded(temp: DataFrame, years=MONTHLY_MEAN_YEARS, ndigits: int = 3) -> DataFrame:
    """As ``monthly_midrange_mean``, rounded half away from zero on the exact
    quotient; ordered by year, month and station_id, all descending."""
    stats = A.monthly_midrange_stats(R.between_years(temp, *years))
    mean = C.round_half_away(F.col("span2_sum"), F.col("days") * 2, ndigits)
    return stats.select("year", "month", "station_id", mean.alias("mean")).orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("station_id").desc()
    )


def top_warmest_station_months(temp: DataFrame, k: int = 10, offset: int = 0, years=MONTHLY_MEAN_YEARS) -> DataFrame:
    stats = A.monthly_midrange_stats(R.between_years(temp, *years))
    table = stats.select("year", "month", "station_id", A.midrange_mean().alias("mean"))
    return R.top_k(table, [F.col("mean").desc(), "year", "month", "station_id"], k, offset)


def monthly_reading_mean(temp: DataFrame, years=MONTHLY_MEAN_YEARS) -> DataFrame:
    """Plain mean of all usable readings per (year, month, station_id)."""
    rows = A.with_year_month(R.between_years(temp, *years))
    return (
        A.mean_of_values(rows, ["year", "month", "station_id"])
        .select("year", "month", "station_id", "mean")
        .orderBy(F.col("station_id").desc(), F.col("year").desc(), F.col("month").desc())
    )


# ------------------------------------------------------- station screens

def station_max_temp_band(temp: DataFrame, band=TEMP_BAND, inclusive: bool = True) -> DataFrame:
    return A.station_max(temp).where(R.in_band("max_value", *band, inclusive))


def screen_stations(temp: DataFrame, precip: DataFrame, measure: str, temp_band=TEMP_BAND,
                    precip_band=PRECIP_BAND, inclusive: bool = True) -> DataFrame:
    """Stations whose highest temperature and a precipitation measure both lie
    in their bands.  ``measure`` is ``daily`` (highest daily total), ``total``
    (all-time total) or ``reading`` (highest single reading).  Both sides are
    reduced to one row per station and filtered before they are joined."""
    return _screen(A.station_max(temp, "max_temp"), precip, measure, temp_band, precip_band, inclusive)


def _screen(t_max: DataFrame, precip: DataFrame, measure: str, temp_band, precip_band,
            inclusive: bool) -> DataFrame:
    """The screen on (station_id, max_temp) rows and the precipitation side."""
    if measure == "daily":
        p = A.max_daily_total(precip).withColumnRenamed("max_total", "max_daily_precip")
        col = "max_daily_precip"
    elif measure == "total":
        p = A.period_totals(precip, "all").select(
            "station_id", F.col("total_exact").cast("double").alias("total_precip")
        )
        col = "total_precip"
    elif measure == "reading":
        p = A.station_max(precip, "max_precip")
        col = "max_precip"
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return _joined_screen(t_max, p, col, temp_band, precip_band, inclusive)


def _joined_screen(t_max: DataFrame, p: DataFrame, col: str, temp_band, precip_band, inclusive: bool) -> DataFrame:
    """Both one-row-per-station sides filtered to their bands, then joined."""
    t = t_max.where(R.in_band("max_temp", *temp_band, inclusive))
    p = p.where(R.in_band(col, *precip_band, inclusive))
    return t.join(p, "station_id").select("station_id", "max_temp", col)


def screen_by_daily_precip(temp: DataFrame, precip: DataFrame, temp_band=TEMP_BAND, precip_band=PRECIP_BAND,
                           inclusive: bool = True) -> DataFrame:
    return screen_stations(temp, precip, "daily", temp_band, precip_band, inclusive)


def screen_by_total_precip(temp: DataFrame, precip: DataFrame, temp_band=TEMP_BAND, precip_band=PRECIP_BAND,
                           inclusive: bool = False) -> DataFrame:
    return screen_stations(temp, precip, "total", temp_band, precip_band, inclusive).orderBy(
        F.col("station_id").desc()
    )


def screen_by_reading_precip(temp: DataFrame, precip: DataFrame, temp_band=TEMP_BAND, precip_band=PRECIP_BAND,
                             inclusive: bool = False) -> DataFrame:
    return screen_stations(temp, precip, "reading", temp_band, precip_band, inclusive).orderBy(
        F.col("station_id").desc()
    )


# ------------------------------------------------------ precipitation sums

def station_daily_precip_totals(precip: DataFrame) -> DataFrame:
    return A.period_totals(precip, "day").select(
        "station_id", "obs_date", F.col("total_exact").cast("double").alias("total")
    )


def station_monthly_precip_totals(precip: DataFrame) -> DataFrame:
    return A.period_totals(precip, "month").select(
        "station_id", "year", "month", F.col("total_exact").cast("double").alias("total")
    )


def station_total_precip(precip: DataFrame) -> DataFrame:
    return A.period_totals(precip, "all").select("station_id", F.col("total_exact").cast("double").alias("total"))


def station_max_daily_precip(precip: DataFrame) -> DataFrame:
    return A.max_daily_total(precip)


# ------------------------------------------------------ regional averages

def _member_monthly_totals(precip: DataFrame, members: DataFrame, years) -> DataFrame:
    """Monthly exact totals of member stations.  The membership is applied as
    a semi join before the aggregate, so non-members never reach the shuffle."""
    rows = S.restrict_to_stations(R.between_years(precip, *years), members)
    return A.period_totals(rows, "month")


def regional_monthly_precip(precip: DataFrame, members: DataFrame, years=REGIONAL_YEARS, ndigits: int = 3) -> DataFrame:
    """Mean over reporting members of each member's monthly total, as a
    ``yyyy-MM`` label and a mean rounded half away from zero."""
    return _regional_mean(_member_monthly_totals(precip, members, years), ndigits)


def regional_monthly_precip_of(precip_days: DataFrame, members: DataFrame, years=REGIONAL_YEARS,
                               ndigits: int = 3) -> DataFrame:
    """``regional_monthly_precip`` from ``station_day_precip``: member days
    in the years summed to monthly totals (exact, so the same totals)."""
    days = S.restrict_to_stations(R.between_years(precip_days, *years), members)
    totals = A.with_year_month(days).groupBy("station_id", "year", "month").agg(
        F.sum("total_exact").alias("total_exact")
    )
    return _regional_mean(totals, ndigits)


def _regional_mean(totals: DataFrame, ndigits: int) -> DataFrame:
    """Mean of member monthly totals per month, labelled and rounded."""
    return totals.groupBy("year", "month").agg(
        F.sum("total_exact").alias("_sum"), F.count("*").alias("_k")
    ).select(
        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        C.round_half_away("_sum", "_k", ndigits).alias("mean"),
    )


def regional_monthly_precip_joined(precip: DataFrame, regional: DataFrame, years=REGIONAL_YEARS) -> DataFrame:
    """Regional mean where every region-list row of a station pairs with its
    monthly total, so a station listed twice weighs twice.  Totals are
    computed per station first; only then is the small list joined."""
    totals = A.period_totals(R.between_years(precip, *years), "month")
    pairs = totals.join(regional.select("station_id"), "station_id")
    return (
        pairs.groupBy("year", "month")
        .agg((F.sum("total_exact").cast("double") / F.count("*").cast("double")).alias("mean"))
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def regional_monthly_temperature(temp: DataFrame, members: DataFrame, years=REGIONAL_YEARS) -> DataFrame:
    """Mean over reporting members of each member's monthly mean temperature."""
    rows = A.with_year_month(S.restrict_to_stations(R.between_years(temp, *years), members))
    means = A.mean_of_values(rows, ["station_id", "year", "month"])
    return means.groupBy("year", "month").agg(
        F.avg("mean").alias("mean"), F.count("*").alias("n_stations")
    )


# ------------------------------------------------ per-station statistics

def station_daily_extremes(temp: DataFrame) -> DataFrame:
    return A.daily_extremes(temp)


def daily_midrange(temp: DataFrame) -> DataFrame:
    return A.daily_midrange(temp)


def station_temperature_extremes(temp: DataFrame) -> DataFrame:
    return R.usable(temp).groupBy("station_id").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.count("*").alias("n")
    )


def readings_per_station_month(temp: DataFrame) -> DataFrame:
    return A.with_year_month(temp).groupBy("station_id", "year", "month").agg(
        F.count("*").alias("n_rows"), F.count_if(C.is_usable("value")).alias("n_values")
    )


def station_monthly_climate_summary(temp: DataFrame, precip: DataFrame) -> DataFrame:
    """Temperature statistics and precipitation totals per station and month,
    each side reduced to one row per key before a full outer join.

    The temperature side is one scan: per-day partials (lowest, highest,
    exact sum, count) roll up to the month, which gives the monthly extremes,
    the plain mean and the mean of daily midranges together."""
    keys = ["station_id", "year", "month"]
    days = A.with_year_month(
        R.usable(temp)
        .groupBy("station_id", "obs_date")
        .agg(
            F.min("value").alias("d_min"),
            F.max("value").alias("d_max"),
            A.exact_sum().alias("d_sum"),
            F.count("*").alias("d_n"),
        )
    )
    t = days.groupBy(*keys).agg(
        F.min("d_min").alias("temp_min"),
        F.max("d_max").alias("temp_max"),
        F.sum("d_sum").alias("_t_sum"),
        F.sum("d_n").alias("temp_n"),
        F.sum(C.exact("d_min") + C.exact("d_max")).alias("span2_sum"),
        F.count("*").alias("days"),
    ).select(
        *keys, "temp_min", "temp_max", "temp_n",
        (F.col("_t_sum").cast("double") / F.col("temp_n").cast("double")).alias("temp_mean"),
        A.midrange_mean().alias("temp_midrange_mean"),
    )
    p = A.period_totals(precip, "month").select(
        *keys, F.col("total_exact").cast("double").alias("precip_total"), F.col("n").alias("precip_n")
    )
    out = t.join(p, keys, "full_outer")
    return out.select(
        *keys,
        "temp_min",
        "temp_max",
        "temp_mean",
        "temp_midrange_mean",
        F.coalesce("temp_n", F.lit(0).cast("long")).alias("temp_n"),
        "precip_total",
        F.coalesce("precip_n", F.lit(0).cast("long")).alias("precip_n"),
    )


def _base_period_normal(monthly: DataFrame, value: Column, base_years) -> Column:
    """Per (station_id, calendar month) of a monthly table: the mean of
    ``value`` over the base-period years, as a window over the monthly rows
    (already one per station and month, so the table is scanned once)."""
    first, last = base_years
    in_base = F.col("year").between(first, last)
    w = Window.partitionBy("station_id", "month")
    return F.sum(F.when(in_base, value)).over(w) / F.count(F.when(in_base, F.lit(1))).over(w).cast("double")


def station_monthly_temperature_anomaly(temp: DataFrame, base_years=NORMAL_YEARS) -> DataFrame:
    """Monthly mean minus the station's base-period normal for that calendar month."""
    monthly = A.mean_of_values(A.with_year_month(temp), ["station_id", "year", "month"]).select(
        "station_id", "year", "month", "mean"
    )
    normal = _base_period_normal(monthly, F.col("mean"), base_years)
    return monthly.withColumn("normal", normal).select(
        "station_id", "year", "month", "mean", "normal", (F.col("mean") - F.col("normal")).alias("anomaly")
    )


def monthly_temperature_quantiles_approx(temp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per month (Greenwald-Khanna
    sketches merged across tasks; rank error at most n / accuracy)."""
    rows = A.with_year_month(R.usable(temp))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("year", "month").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "year", "month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def station_data_coverage(temp: DataFrame, stations: DataFrame) -> DataFrame:
    """Days with data and usable readings per station and year, and whether
    every such day lies inside all of the station's measuring periods."""
    per_day = R.usable(temp).groupBy("station_id", "obs_date").agg(F.count("*").alias("_n"))
    per_year = per_day.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count("*").alias("days_with_data"),
        F.sum("_n").alias("n_readings"),
        F.min("obs_date").alias("_first"),
        F.max("obs_date").alias("_last"),
    )
    # Inside all periods <=> inside their intersection [latest start, earliest end].
    periods = stations.groupBy("station_id").agg(
        F.max("measuring_from").alias("_from"), F.min("measuring_to").alias("_to"), F.lit(True).alias("_known")
    )
    inside = (F.col("_first") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_last") <= F.col("_to")))
    return per_year.join(periods, "station_id", "left").select(
        "station_id",
        "year",
        "days_with_data",
        "n_readings",
        F.when(F.col("_known"), F.coalesce(inside, F.lit(False))).alias("in_period"),
    )


def unknown_station_readings(temp: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Station numbers used by readings but absent from the station list.
    Readings are first reduced to one row per station number, so the anti
    join only sees as many rows as there are station numbers."""
    known = stations.select("station_id").distinct()

    def per_station(readings: DataFrame, source: str) -> DataFrame:
        return (
            readings.groupBy("station_id")
            .agg(F.count("*").alias("n_rows"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
            .join(known, "station_id", "left_anti")
            .select(F.lit(source).alias("source"), "station_id", "n_rows", "first_date", "last_date")
        )

    return per_station(temp, "temperature").unionByName(per_station(precip, "precipitation"))


# ------------------------------------------------------- spells and gaps

SPELL_THRESHOLD = 20.0
SPELL_MIN_DAYS = 3
GAP_MIN_DAYS = 7


def warm_spells(temp: DataFrame, threshold: float = SPELL_THRESHOLD, min_days: int = SPELL_MIN_DAYS) -> DataFrame:
    """Runs of consecutive days on which a station's highest usable
    temperature exceeds ``threshold``, at least ``min_days`` long.

    Readings are first reduced to one row per station and day, so the
    window below holds at most one row per calendar day of a station,
    however many readings that station sends.  Consecutive days share
    ``obs_date - row_number``, the classic gaps-and-islands key.
    """
    days = (
        R.usable(temp).groupBy("station_id", "obs_date").agg(F.max("value").alias("_max"))
        .where(F.col("_max") > F.lit(float(threshold)))
    )
    w = Window.partitionBy("station_id").orderBy("obs_date")
    islands = days.withColumn("_island", F.date_sub("obs_date", F.row_number().over(w)))
    return (
        islands.groupBy("station_id", "_island")
        .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
             F.count("*").alias("days"), F.max("_max").alias("peak_value"))
        .where(F.col("days") >= min_days)
        .select("station_id", "start_date", "end_date", "days", "peak_value")
    )


def station_record_gaps(temp: DataFrame, min_days: int = GAP_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days without a usable
    reading between two days that have one, per station."""
    days = R.usable(temp).select("station_id", "obs_date").distinct()
    w = Window.partitionBy("station_id").orderBy("obs_date")
    prev = days.withColumn("_prev", F.lag("obs_date").over(w))
    missing = F.datediff("obs_date", "_prev") - 1
    return prev.where(missing >= min_days).select(
        "station_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        missing.cast("int").alias("missing_days"),
    )


def station_monthly_precip_anomaly(precip: DataFrame, base_years=NORMAL_YEARS) -> DataFrame:
    """Each station's monthly precipitation total against its own normal for
    that calendar month: the mean of its base-period monthly totals.  The
    normal is the exact decimal sum of those totals divided by their number."""
    totals = A.period_totals(precip, "month")
    normal = _base_period_normal(totals, F.col("total_exact"), base_years)
    total = F.col("total_exact").cast("double")
    return totals.withColumn("normal", normal.cast("double")).select(
        "station_id", "year", "month", total.alias("total"), "normal", (total - F.col("normal")).alias("anomaly"),
        F.when(F.col("normal") > 0, total / F.col("normal")).alias("ratio"),
    )


# Limits of the yearly climate indices, in degrees C: frost days have a
# lowest reading below 0, ice days a highest reading below 0, summer days a
# highest reading above 25, tropical nights a lowest reading above 20;
# growing degree days count the daily midrange above a base of 5.
FROST_LIMIT = 0.0
SUMMER_LIMIT = 25.0
TROPICAL_NIGHT_LIMIT = 20.0
GROWING_BASE = 5.0


def station_yearly_climate_indices(temp: DataFrame) -> DataFrame:
    """Per station and year, from each day's lowest and highest usable
    reading: days with data, frost days, ice days, summer days, tropical
    nights and growing degree days (the sum over days of the midrange's
    excess over the base, 0 for colder days).

    Readings are reduced to one row per station and day on the map side
    first, so the yearly counts read at most one row per station and
    calendar day.  The degree-day sum is exact: twice each day's midrange is
    the exact decimal lowest + highest, and halving the total is exact."""
    days = A.daily_extremes(temp)
    span2 = C.exact("min_value") + C.exact("max_value")
    excess2 = F.greatest(span2 - F.lit(2 * GROWING_BASE).cast(C.EXACT), F.lit(0).cast(C.EXACT))
    return (
        days.groupBy("station_id", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("days_with_data"),
            F.count(F.when(F.col("min_value") < F.lit(FROST_LIMIT), F.lit(1))).alias("frost_days"),
            F.count(F.when(F.col("max_value") < F.lit(FROST_LIMIT), F.lit(1))).alias("ice_days"),
            F.count(F.when(F.col("max_value") > F.lit(SUMMER_LIMIT), F.lit(1))).alias("summer_days"),
            F.count(F.when(F.col("min_value") > F.lit(TROPICAL_NIGHT_LIMIT), F.lit(1))).alias("tropical_nights"),
            F.sum(excess2).alias("_excess2"),
        )
        .select(
            "station_id", "year", "days_with_data", "frost_days", "ice_days", "summer_days", "tropical_nights",
            (F.col("_excess2").cast("double") / F.lit(2.0)).alias("growing_degree_days"),
        )
    )


# Limits of the yearly precipitation indices, in mm per day: a wet day has a
# total of at least 1, a heavy precipitation day at least 10.
WET_DAY_MM = 1.0
HEAVY_DAY_MM = 10.0


def station_yearly_precip_indices(precip: DataFrame) -> DataFrame:
    """Per station and year, from exact daily totals of the usable readings:
    days with data, wet days (total of at least 1 mm), heavy precipitation
    days (at least 10 mm), the highest daily total, the total over wet days
    and the mean wet-day total (null without a wet day).

    The readings are reduced to one exact total per station and day first,
    so every index reads at most one row per station and calendar day."""
    daily = A.period_totals(precip, "day")
    total = F.col("total_exact")
    wet = total >= F.lit(WET_DAY_MM).cast(C.EXACT)
    return (
        daily.groupBy("station_id", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("days_with_data"),
            F.count(F.when(wet, F.lit(1))).alias("wet_days"),
            F.count(F.when(total >= F.lit(HEAVY_DAY_MM).cast(C.EXACT), F.lit(1))).alias("heavy_days"),
            F.max(total).alias("_max"),
            F.sum(F.when(wet, total).otherwise(F.lit(0).cast(C.EXACT))).alias("_wet_total"),
        )
        .select(
            "station_id", "year", "days_with_data", "wet_days", "heavy_days",
            F.col("_max").cast("double").alias("max_daily_total"),
            F.col("_wet_total").cast("double").alias("wet_day_total"),
            F.when(F.col("wet_days") > 0,
                   F.col("_wet_total").cast("double") / F.col("wet_days").cast("double")).alias("wet_day_intensity"),
        )
    )


# A dry spell is a run of at least this many consecutive days, each with a
# reported daily precipitation total below the wet-day limit.
DRY_SPELL_MIN_DAYS = 5


def dry_spells(precip: DataFrame, min_days: int = DRY_SPELL_MIN_DAYS, wet_mm: float = WET_DAY_MM) -> DataFrame:
    """Runs of consecutive calendar days on which a station reported a usable
    daily total below ``wet_mm``, at least ``min_days`` long, with their
    total.  A day without a report ends a run: it is unknown, not dry.

    Like ``warm_spells`` the readings are first reduced to one exact total
    per station and day, so the window holds at most one row per calendar
    day of a station."""
    days = A.period_totals(precip, "day").where(F.col("total_exact") < F.lit(wet_mm).cast(C.EXACT))
    w = Window.partitionBy("station_id").orderBy("obs_date")
    islands = days.withColumn("_island", F.date_sub("obs_date", F.row_number().over(w)))
    return (
        islands.groupBy("station_id", "_island")
        .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
             F.count("*").alias("days"), F.sum("total_exact").alias("_total"))
        .where(F.col("days") >= min_days)
        .select("station_id", "start_date", "end_date", "days", F.col("_total").cast("double").alias("total"))
    )


# A station's trend needs at least this many months with an anomaly.
TREND_MIN_MONTHS = 24


def station_temperature_trend(temp: DataFrame, base_years=NORMAL_YEARS, min_months: int = TREND_MIN_MONTHS) -> DataFrame:
    """Warming trend per station: the least-squares slope of its monthly
    temperature anomalies (``station_monthly_temperature_anomaly``) against
    time, in degrees per decade.  Anomalies remove the seasonal cycle, so
    months missing from a year do not bias the slope.  Time is the middle of
    the month in years (year + (month - 0.5) / 12).  Only months with an
    anomaly count; stations with fewer than ``min_months`` are left out.

    The slope is Spark's ``regr_slope`` aggregate, which combines partial
    moments on the map side, so a station's months never meet in one task."""
    anomalies = station_monthly_temperature_anomaly(temp, base_years).where(F.col("anomaly").isNotNull())
    t = F.col("year").cast("double") + (F.col("month").cast("double") - F.lit(0.5)) / F.lit(12.0)
    return (
        anomalies.groupBy("station_id")
        .agg(
            F.count("*").alias("n_months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope("anomaly", t) * F.lit(10.0)).alias("trend_per_decade"),
        )
        .where(F.col("n_months") >= min_months)
    )
