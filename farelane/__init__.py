"""farelane: trip-record analytics on Spark.

Reads monthly meter records, conforms and cleans them, stores them as
date-partitioned tables, and derives a star schema (a trip fact with
date-hour and zone dimensions) plus daily, hourly and per-zone marts,
key-integrity checks, dashboard queries, analytics and a streaming feed
ingest.  Every step is a Spark DataFrame plan.
"""

from farelane.schema import DECLARED_COLUMNS, DECLARED_SCHEMA

__all__ = ["DECLARED_COLUMNS", "DECLARED_SCHEMA"]
