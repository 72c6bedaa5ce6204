"""wattcast: weather-driven daily energy-usage models on Spark.

The library turns four raw utility tables -- daily meter register reads,
service points (premises with meter coordinates), weather stations and hourly
station temperatures -- into one linear usage model per meter:

* ``sources``   read the raw tables with declared schemas, write result tables
* ``functions`` column-level building blocks (geodesic distance, degree-hour
  rule, calendar flags, coordinate-text parsing)
* ``operators`` DataFrame -> DataFrame steps (usage rows, nearest weather
  site, wide degree-hours, training table, per-meter least squares, forecasts)
* ``streaming`` incremental upkeep of current tables (batch merges and
  Structured Streaming jobs)
* ``plans``     whole jobs and named reports over a folder of tables
"""

__version__ = "0.1.0"
