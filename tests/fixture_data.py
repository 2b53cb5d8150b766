"""A small hand-made network whose report results are known.

The readings sit on the year, threshold and band boundaries of the standard
reports.  Stations 101 and 102 form the region.
"""

import datetime as dt

from klimspark import schemas

TEMPERATURE_LINES = """\
101;1949-12-31;12:00:00;-40.0;G
101;1950-01-01;06:00:00;-12.5;G
101;1959-12-31;12:00:00;1.0;G
101;1960-01-01;12:00:00;2.0;G
101;2013-06-02;06:00:00;10.0;G
101;2013-06-02;09:00:00;13.0;G
101;2013-06-02;12:00:00;25.0;G
101;2013-06-03;12:30:00;13.0;Y
102;2013-06-03;00:00:00;8.0;G
102;2013-06-03;12:00:00;27.0;G
102;2013-06-04;06:00:00;13.0;G
99;2014-12-31;12:00:00;-3.0;G
99;2015-01-01;12:00:00;28.0;G"""

PRECIPITATION_LINES = """\
101;1992-12-31;06:00:00;5.0;G
101;1993-01-01;06:00:00;60.0;G
101;1993-01-01;07:00:00;40.0;G
102;1993-01-01;06:00:00;70.0;G
102;1993-01-02;06:00:00;80.0;Y
102;2016-12-31;06:00:00;0.0;G
102;2017-01-01;06:00:00;1.0;G
99;1993-01-01;06:00:00;150.0;G
99;1993-01-01;07:00:00;50.0;G"""

STATION_ROWS = [
    ("101", "Centre", 2.0, 58.4274, 14.826),
    ("102", "Öster", 2.0, 58.4274, 15.826),
    ("99", "North", 2.0, 59.4274, 14.826),
]

ARRIVAL = dt.datetime(2020, 1, 1)


def readings(spark, text):
    rows = []
    for line in text.splitlines():
        st, d, t, v, q = line.split(";")
        rows.append((st, dt.date.fromisoformat(d), t, float(v), q, ARRIVAL))
    return spark.createDataFrame(rows, schemas.READINGS)


def temperature(spark):
    return readings(spark, TEMPERATURE_LINES)


def precipitation(spark):
    return readings(spark, PRECIPITATION_LINES)


def stations(spark):
    rows = [(*r, dt.date(1940, 1, 1), None) for r in STATION_ROWS]
    return spark.createDataFrame(rows, schemas.STATIONS)


def region(spark):
    return spark.createDataFrame(STATION_ROWS[:2], schemas.REGIONAL_STATIONS)
