"""Feed-line parsing sets every kind of malformed line aside with a reason."""

from klimspark.sources import feed as FEED

# Made-up raw lines for the test, covering the dirt the feeds are known to carry.
LINES = [
    (1, "100;2013-06-04;12:00:00;13.5;G", None),
    (2, " 100 ;2013-06-04 ;12:00:00 ;13.5 ;G \r", None),
    (3, "100;2013-06-04;24:00:00;;", None),
    (4, "100;2013-06-04;12:00:00;-0.5;G;extra;field", None),
    (5, "100;2013-06-04;12:00:00;NaN;G", "bad value"),
    (6, "100;2013-06-04;12:00:00;1,5;G", "bad value"),
    (7, "100;2013-02-30;12:00:00;1.5;G", "bad date"),
    (8, "100;2013-14-31;12:00:00;1.5;G", "bad date"),
    (9, "100;2013-06-04;24:00:01;1.5;G", "bad time"),
    (10, "100;2013-06-04;12:60:00;1.5;G", "bad time"),
    (11, "100;2013-06-04;12:00:00", "too few fields"),
    (12, "", "too few fields"),
    (13, "#" + "x" * 5000, "too few fields"),
    (14, "stationsnummer;datum;tid;värde;kvalitet", "bad date"),
    (15, ";2013-06-04;12:00:00;1.5;G", "empty station"),
    (16, "100;2013-06-04;12:00:00;Infinity;G", "bad value"),
]


def test_reading_lines(spark):
    lines = spark.createDataFrame([(i, s) for i, s, _ in LINES], "line_id long, line string")
    parsed = {r.line_id: r for r in FEED.parse_reading_lines(lines).collect()}
    for line_id, _, reason in LINES:
        assert parsed[line_id].reason == reason, line_id
    assert parsed[2].station_id == "100" and parsed[2].value == 13.5 and parsed[2].quality == "G"
    assert parsed[3].obs_second == 86400 and parsed[3].value is None and parsed[3].quality is None
    valid, quarantine = FEED.split_valid(FEED.parse_reading_lines(lines), FEED.READING_OUTPUT)
    assert valid.count() + quarantine.count() == len(LINES)


def test_station_lines(spark):
    rows = [
        (1, "100;Name;1.5;58.1;15.2;1962-02-26 00:00:00;2016-12-31 23:59:59;1.5"),
        (2, "101;Other;;;16.0"),
        (3, "102;Bad;1,5;58.1;15.2"),
        (4, "103;Short;1.0;58.0"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    parsed = {r.line_id: r for r in FEED.parse_station_lines(lines).collect()}
    assert parsed[1].reason is None and parsed[1].latitude == 58.1
    assert parsed[2].reason is None and parsed[2].latitude is None and parsed[2].longitude == 16.0
    assert parsed[3].reason == "bad height"
    assert parsed[4].reason == "too few fields"
