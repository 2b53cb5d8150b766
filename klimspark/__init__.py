"""klimspark: weather-station analytics on Apache Spark.

The library turns temperature and precipitation readings from a national
station network into climate reports, station screens, regional averages and
Gaussian-kernel temperature forecasts.  Every job is a DataFrame plan built
from Spark's own expressions, so Catalyst prunes columns, pushes date filters
into the Parquet scan and plans the shuffles; no row passes through Python.

Layout:

* ``sources``   -- table readers, raw feed-line parsing, report writers.
* ``functions`` -- column expressions (usable values, calendar parts,
  haversine distance, Gaussian kernel, exact rounding).
* ``operators`` -- reusable DataFrame operators (filters, aggregates, joins,
  prefix sums, de-duplication, keyed merges).
* ``plans``     -- end-to-end reports, forecasts and the per-job entry points.
* ``streaming`` -- Structured Streaming versions of the incremental reports
  and of the feed ingest.
"""

__version__ = "0.1.0"
