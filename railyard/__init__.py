"""railyard: public-transport analytics on Apache Spark.

The package loads GTFS timetables, audits and cleans them, turns GTFS-Realtime
trip-update and service-alert polls into queryable history (batch or
Structured Streaming), and answers operational questions about the timetable
and the realtime feed.  Every operator is a function from DataFrames to a
lazy DataFrame; nothing is collected on the Spark driver unless a function
says so in its docstring.

Subpackages:

* ``functions``  - column expressions (cell cleaning, typing, service time).
* ``sources``    - readers and writers for timetable tables and landed polls.
* ``operators``  - the analytical and data-quality operators.
* ``plans``      - multi-step jobs built from operators (feed import, reports).
* ``streaming``  - Structured Streaming ingestion and streaming analytics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
