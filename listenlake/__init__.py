"""listenlake: analytics for the event log of a music-streaming service, on Spark.

The package turns a stream of JSON listening events into a Parquet lake, cleans
the lake into play-level views, builds artist, hourly, location and per-listener
marts, answers dashboard queries, trains an implicit-feedback recommender and
guards the daily batch with data-quality gates.  Every step is a DataFrame
function, so Catalyst plans the work and the same code runs on a laptop and on
a cluster.

Modules:

- ``schema``          the declared event and recommendation schemas
- ``session``         session settings and shared working folders
- ``functions``       column expressions (JSON decoding, ids, times, rounding)
- ``sources``         lake, topic, file-listing and catalog readers and writers
- ``operators``       staging, marts, reports, recommender and quality gates
- ``streaming``       the ingest stream from topic to lake
- ``plans``           whole jobs over a data folder, including the daily batch
"""

__version__ = "0.1.0"
