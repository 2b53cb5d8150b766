"""Long-term climate statistics of the station network.

All of them start from one row per station and month, day or year, so the
readings are scanned and shuffled once; what follows grows with stations and
calendar time only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klimspark.functions import columns as C
from klimspark.operators import aggregates as A
from klimspark.operators import components as G
from klimspark.operators import quality as Q
from klimspark.operators import readings as R
from klimspark.operators import stations as S
from klimspark.plans import reports as P
from klimspark.session import checkpointed

#: Normal periods of thirty years, first and last year.
NORMAL_PERIODS = ((1961, 1990), (1971, 2000), (1981, 2010))
#: Items that a stored quantile summary keeps; its ranks are then off by about 0.1 percent.
SUMMARY_ITEMS = 4096


def station_anomalies(temp: DataFrame) -> DataFrame:
    """Monthly anomalies of every station: station_id, year, month, mean, anomaly (null without a normal)."""
    return P.station_monthly_temperature_anomaly(temp).select("station_id", "year", "month", "mean", "anomaly")


def network_index(anomalies: DataFrame, positions: DataFrame) -> DataFrame:
    """One anomaly per month for the whole network.

    Stations are averaged within one-degree cells first, and cells are weighted
    by the cosine of their latitude, so a dense cluster of stations counts as
    the area it covers.
    """
    cell = [F.floor("latitude").alias("cell_lat"), F.floor("longitude").alias("cell_lon")]
    located = anomalies.where("anomaly IS NOT NULL").join(positions, "station_id")
    cells = located.groupBy("year", "month", *cell).agg(F.avg("anomaly").alias("anomaly"), F.count("*").alias("n"))
    weight = F.cos(F.radians(F.col("cell_lat") + 0.5))
    return cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.count("*").alias("n_cells"), F.sum("n").alias("n_stations")
    )


def station_breaks(anomalies: DataFrame, positions: DataFrame, least_stations: int = 3, least_years: int = 10) -> DataFrame:
    """The year in which each station most likely shifted against the network.

    Yearly means of the difference between station and network are
    standardised; the break is where the means before and after it differ
    most (the standard normal homogeneity test).  Both means come from one
    running sum over a station's years.  Stations whose difference never
    changes have no row.
    """
    index = network_index(anomalies, positions).where(F.col("n_stations") >= least_stations)
    index = index.select("year", "month", F.col("anomaly").alias("network"))
    own = anomalies.where("anomaly IS NOT NULL").join(positions.select("station_id"), "station_id", "left_semi")
    yearly = own.join(index, ["year", "month"]).groupBy("station_id", "year").agg(F.avg(F.col("anomaly") - F.col("network")).alias("x"))

    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    n, k = F.col("n"), F.col("k")
    years = yearly.withColumns({
        "n": F.count("*").over(station), "mean": F.avg("x").over(station), "sd": F.stddev_samp("x").over(station),
        "k": F.count("*").over(so_far), "sum": F.sum("x").over(so_far), "total": F.sum("x").over(station),
        "next": F.lead("year").over(station.orderBy("year")),
    }).where((n >= least_years) & (F.col("sd") >= 1e-9) & F.col("next").isNotNull())
    before, after = F.col("sum") / k, (F.col("total") - F.col("sum")) / (n - k)
    statistic = k * F.pow((before - F.col("mean")) / F.col("sd"), 2) + (n - k) * F.pow((after - F.col("mean")) / F.col("sd"), 2)
    found = years.select("station_id", "n", "k", "next", statistic.alias("statistic"), (after - before).alias("shift"))
    best = F.max_by(F.struct("n", "next", "statistic", "shift"), F.struct(F.round("statistic", 9), -k)).alias("b")
    return found.groupBy("station_id").agg(best).select(
        "station_id", F.col("b.n").alias("n_years"), F.col("b.next").alias("break_year"), "b.statistic", "b.shift"
    )


def homogenized_means(anomalies: DataFrame, breaks: DataFrame, critical: float = 8.5) -> DataFrame:
    """Monthly means with the shift at a significant break added to the years before it."""
    counted = breaks.where(F.col("statistic") > critical).select("station_id", "break_year", "shift")
    adjustment = F.when(F.col("year") < F.col("break_year"), F.col("shift")).otherwise(F.lit(0.0))
    rows = anomalies.join(counted, "station_id", "left").withColumn("adjustment", adjustment)
    return rows.select("station_id", "year", "month", "mean", "adjustment", (F.col("mean") + F.col("adjustment")).alias("adjusted_mean"))


def _trend(rows: pa.Table) -> pa.Table:
    """Median slope of one station over all pairs of its months, and how many pairs rise or fall."""
    order = np.argsort(rows["at"].to_numpy())
    at, anomaly = rows["at"].to_numpy()[order], rows["anomaly"].to_numpy()[order]
    early, late = np.triu_indices(len(at), 1)
    change = anomaly[late] - anomaly[early]
    slope = float(np.median(change / ((at[late] - at[early]) / 120)))
    columns = [rows["station_id"][:1], [len(at)], [slope], [int((change > 1e-9).sum())], [int((change < -1e-9).sum())]]
    return pa.table(columns, ["station_id", "n_months", "slope", "n_rising", "n_falling"])


def robust_trends(anomalies: DataFrame, least_months: int = 24) -> DataFrame:
    """Trend of each station by the median slope (Theil-Sen) and the Mann-Kendall test.

    A station has one anomaly a month at most, so a task that holds one station
    holds some thousand numbers however many readings there are.
    """
    known = anomalies.where("anomaly IS NOT NULL").select("station_id", (F.col("year") * 12 + F.col("month")).alias("at"), "anomaly")
    known = known.withColumn("n", F.count("*").over(Window.partitionBy("station_id"))).where(F.col("n") >= least_months).drop("n")
    found = known.groupBy("station_id").applyInArrow(_trend, "station_id string, n_months bigint, slope double, n_rising bigint, n_falling bigint")
    n, s = F.col("n_months").cast("double"), (F.col("n_rising") - F.col("n_falling")).cast("double")
    z = (s - F.signum(s)) / F.sqrt(n * (n - 1) * (2 * n + 5) / 18)
    trend = F.when(F.col("z") > 1.96, "warming").when(F.col("z") < -1.96, "cooling").otherwise("none")
    return found.withColumn("z", z).withColumn("trend", trend)


def return_levels(precip: DataFrame, periods: tuple[int, ...] = (10, 50, 100), least_years: int = 10) -> DataFrame:
    """Daily precipitation to expect once in so many years, per station.

    A Gumbel distribution is fitted by its moments to the highest daily total
    of each year.  Of re-sent readings only the latest delivery counts.
    """
    daily = A.period_totals(Q.latest_per_key(precip), "day")
    yearly = daily.groupBy("station_id", F.year("obs_date").alias("year")).agg(F.max("total_exact").cast("double").alias("most"))
    stats = yearly.groupBy("station_id").agg(F.count("*").alias("n_years"), F.avg("most").alias("mean_max"), F.stddev_samp("most").alias("sd"))
    scale = F.col("sd") * (math.sqrt(6) / math.pi)
    levels = [(F.col("mean_max") - scale * (0.5772156649 + math.log(-math.log(1 - 1 / t)))).alias(f"level_{t}") for t in periods]
    return stats.where(F.col("n_years") >= least_years).select("station_id", "n_years", "mean_max", *levels)


def filled_hours(temp: DataFrame, gap_hours: int = 12) -> DataFrame:
    """Every station's temperature at full hours, on the straight line between readings at most ``gap_hours`` apart.

    Successive readings meet in blocks of thirty days, and a reading just
    after a block's end also closes the last gap of the block.  So a station with very
    many readings is spread over many tasks.
    """
    block, gap = 30 * 86_400, gap_hours * 3600
    instant = F.datediff("obs_date", F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + C.second_of_day("obs_time")
    latest = F.max_by("value", F.struct("received_at", "value")).alias("value")
    rows = R.usable(temp).groupBy("station_id", instant.alias("at")).agg(latest).where("at IS NOT NULL")
    own = F.floor(F.col("at") / block)
    blocks = F.when(F.col("at") - own * block <= gap, F.array(own, own - 1)).otherwise(F.array(own))
    order = Window.partitionBy("station_id", "block").orderBy("at")
    pairs = rows.withColumns({"own": own, "block": F.explode(blocks)}).withColumns({"next_at": F.lead("at").over(order), "next_value": F.lead("value").over(order)})
    near = F.col("next_at") - F.col("at") <= gap
    last = F.when(near, F.floor((F.col("next_at") - 1) / 3600)).otherwise(F.floor(F.col("at") / 3600))
    first = F.ceil(F.col("at") / 3600)
    hours = pairs.where("own = block").where(first <= last).withColumn("hour", F.explode(F.sequence(first, last)))
    second = F.col("hour") * 3600
    share = (second - F.col("at")) / (F.col("next_at") - F.col("at"))
    line = F.col("value") + (F.col("next_value") - F.col("value")) * share
    line = F.greatest(F.least("value", "next_value"), F.least(F.greatest("value", "next_value"), line))
    exact = second == F.col("at")
    return hours.select(
        "station_id", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int")).alias("obs_date"),
        F.pmod("hour", F.lit(24)).cast("int").alias("obs_hour"), F.when(exact, F.col("value")).otherwise(line).alias("value"), (~exact).alias("filled"),
    )


def month_summaries(temp: DataFrame) -> DataFrame:
    """A mergeable quantile sketch of the usable temperatures of every station, year and month."""
    rows = A.with_year_month(R.usable(temp))
    return rows.groupBy("station_id", "year", "month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_ITEMS)).alias("sketch"))


def quantiles_of(summaries: DataFrame, keys: list[str | Column], levels: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate percentiles of any groups of stored summaries, without the readings."""
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SUMMARY_ITEMS)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in levels]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *found)


def period_quantiles(summaries: DataFrame, periods: tuple[tuple[int, int], ...] = NORMAL_PERIODS) -> DataFrame:
    """Percentiles per station and calendar month in each period of years."""
    names = F.filter(F.array(*(
        F.when(F.col("year").between(first, last), F.lit(f"{first}-{last}")) for first, last in periods
    )), lambda name: name.isNotNull())
    return quantiles_of(summaries.withColumn("period", F.explode(names)), ["period", "station_id", "month"])


def suspect_readings(temp: DataFrame, spreads: float = 5.0, least: int = 30) -> DataFrame:
    """Readings far from their station's typical value for the calendar month.

    Typical value and spread are medians, which Spark merges from counts
    of distinct values.  Both sides are rounded to three decimals before they are compared.
    """
    keys = ["station_id", "_month"]
    rows = R.usable(temp).withColumn("_month", F.month("obs_date"))
    counted = rows.groupBy(*keys, "value").agg(F.count("*").alias("uses"))
    typical = counted.groupBy(*keys).agg(F.sum("uses").alias("n"), F.percentile("value", 0.5, F.col("uses")).alias("typical")).where(F.col("n") >= least)
    away = F.abs(F.col("value") - F.col("typical"))
    spread = counted.join(typical, keys).groupBy(*keys, "typical").agg(F.percentile(away, 0.5, F.col("uses")).alias("spread"))
    far = F.round(away, 3) > F.round(spreads * F.col("spread"), 3)
    return rows.join(spread, keys).where(far).select(*temp.columns, "typical", "spread")


def heat_events(temp: DataFrame, positions: DataFrame, above: float = 25.0, reach_km: float = 100.0, days: int = 1) -> DataFrame:
    """Hot days at stations near each other on dates near each other, joined into events.

    A hot day is a station's date with a reading above the threshold.  Work
    grows with the hot days and the stations in reach of each.
    """
    located = R.usable(temp).where(F.col("value") > above).join(positions.select("station_id"), "station_id", "left_semi")
    hot = checkpointed(located.groupBy("obs_date", "station_id").agg(F.max("value").alias("peak")))

    here = positions.select("station_id", "latitude", "longitude")
    there = here.toDF("other_id", "p_latitude", "p_longitude")
    near = S.pairs_within(here, there, reach_km + 0.001).where(F.round("distance_km", 3) <= reach_km).select("station_id", "other_id")
    near = near.union(positions.select("station_id", "station_id")).distinct()
    later = F.explode(F.sequence("obs_date", F.date_add("obs_date", days), F.expr("INTERVAL 1 DAY")))
    ahead = hot.join(near, "station_id").select(F.struct("obs_date", "station_id").alias("a"), later.alias("obs_date"), F.col("other_id").alias("station_id"))
    links = ahead.join(hot, ["obs_date", "station_id"]).select("a", F.struct("obs_date", "station_id").alias("b"))

    # An event's first hot day, by date and station, is the smallest of its group.
    day = F.struct("obs_date", "station_id")
    events = hot.withColumn("node", day).join(G.linked_groups(links), "node", "left").withColumn("first", F.coalesce("root", "node"))
    found = events.groupBy("first").agg(
        F.max("obs_date").alias("last_date"), F.count_distinct("obs_date").alias("n_days"), F.count_distinct("station_id").alias("n_stations"),
        F.count("*").alias("n_station_days"), F.max("peak").alias("peak"),
    )
    return found.select(F.col("first.obs_date").alias("first_date"), F.col("first.station_id").alias("first_station_id"), *found.columns[1:])


def mean_revisions(temp: DataFrame, published_day: int = 10) -> DataFrame:
    """Monthly means as first published, and as later deliveries left them.

    A month is published as day ``published_day`` of the next month begins, in
    UTC.  Both states of an observation come from one aggregate.
    """
    published = F.date_add(F.add_months(F.trunc("obs_date", "month"), 1), published_day - 1)
    in_time = F.unix_micros("received_at") < F.unix_date(published).cast("bigint") * 86_400_000_000
    order = F.struct("received_at", F.col("value").isNotNull(), "value")
    states = temp.groupBy(*Q.OBSERVATION_KEY).agg(F.max_by("value", F.when(in_time, order)).alias("early"), F.max_by("value", order).alias("late"))
    early, late = (F.when(C.is_usable(name), F.col(name)) for name in ("early", "late"))
    rows = states.select("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), early.alias("early"), late.alias("late"))
    return rows.where("early IS NOT NULL OR late IS NOT NULL").groupBy("station_id", "year", "month").agg(
        F.avg("early").alias("published_mean"), F.avg("late").alias("final_mean"), F.count("early").alias("n_published"), F.count("late").alias("n_final"),
        F.count_if(~F.col("early").eqNullSafe(F.col("late"))).alias("n_changed"),
    )
