"""emberline: daily wildfire, weather and air-quality analytics on Spark.

The package turns landed feed payloads (AQI files, current AQI observations,
weather payloads, wildfire perimeter and current-fire pages) into daily raw
tables, forecasts fire activity and its air-quality impact a year ahead, and
publishes historical, latest-day and forecast analytics tables with data
quality checks and type-2 snapshots.

Every operator is a DataFrame -> DataFrame function. Only small, bounded values
reach the Spark driver: single-row scalars, row counts and the months an upsert
touches. Jobs that read a folder of stored tables live in
:mod:`emberline.plans.jobs`.
"""

__version__ = "0.1.0"
