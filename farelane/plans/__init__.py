"""Jobs: each reads the input tables of a folder and returns a DataFrame.

Every public job takes ``(spark, data_dir)``; the folder holds
``trip_records.parquet``, ``legacy_trip_records.parquet``,
``zone_lookup.parquet``, ``trip_codes.parquet`` and
``trip_messages.parquet``.  Jobs that store tables write them under a new
folder inside the session's checkpoint folder and return what they read
back.
"""
