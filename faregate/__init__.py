"""faregate: a PySpark batch analytics engine for fare-card tap records.

It turns raw, dirty tap-in/tap-out exports into a checked star schema and the
dashboards built on it. Every step is a plain ``DataFrame -> DataFrame``
function so that Catalyst plans the whole flow:

* ``faregate.sources``   reading landed CSV exports and writing tables
* ``faregate.functions`` column expressions (fares, calendar, CSV fields, text)
* ``faregate.operators`` generic cleaning, dimension, join, quality and
  profiling operators
* ``faregate.plans``     the transit models, dashboards, reports, the daily
  refresh and folder-level jobs
* ``faregate.streaming`` the incremental (Structured Streaming) variants
"""

__version__ = "0.1.0"
