"""zonecast: hourly taxi demand per zone, forecast and evaluated on Spark.

The package is a set of DataFrame -> DataFrame functions grouped by concern:

- ``sources``: readers and writers for trip files, the zone lookup, the trip
  feed, month-partitioned stage tables and error CSVs.
- ``functions``: column expressions (time parsing, hour truncation, calendar
  fields, error measures, fixed-precision text).
- ``operators``: the table work itself (cleaning, hourly counts, features,
  splits, the seasonal baseline, boosted trees, error breakdowns, the
  dashboard's series and lists).
- ``plans``: monthly jobs that chain operators, write stage tables and return
  what they wrote.
- ``streaming``: Structured Streaming jobs over the trip feed and the merge of
  feed trips into the hourly table.
"""

__version__ = "0.1.0"
