"""feedkeeper: follow document change feeds with Spark and keep keyed trackers of them.

The package is organised as Spark users think about a job:

* ``sources``    - declared schemas, table and collection readers, the JDBC sink;
* ``functions``  - column expressions (topic queries, JSON payloads, timestamp parsing);
* ``operators``  - DataFrame-to-DataFrame building blocks (latest row per key, paging, replay);
* ``streaming``  - Structured Streaming jobs (subscribe, ingest into a tracker, mirror);
* ``plans``      - named jobs that read a folder of Parquet tables and compose the above.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
