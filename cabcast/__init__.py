"""cabcast: weather-aware taxi income history and analog forecasting on Spark.

The library turns raw trip records and station weather reports into history
tables of average cab income per weather condition, weekday and hour, then
matches each hour of a weather forecast to the most similar past condition to
predict income city-wide and per pickup area.  Everything is expressed as
DataFrame transformations so Catalyst plans it and the work scales with the
cluster.

Subpackages:

* ``functions`` - column expressions (parsing, bins, rates, match key, labels).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, hourly
  metrics, history, nearest as-of join, forecast hours, views).
* ``sources``   - declared schemas, CSV/JSON scans and the table store.
* ``plans``     - the composed jobs and the named queries over a data folder.
* ``streaming`` - Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
