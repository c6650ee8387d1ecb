"""tripmart: a Spark-native analytics engine for shared-mobility trip data.

The package loads raw bike-share operational tables into a star schema
(calendar, weather types, versioned clients, cleansed docking locks and an
incremental ride fact), answers warehouse questions over it, exports rides as
nested documents, merges them into a property graph, and runs the same loads
as Structured Streaming jobs.

Layout:
    sources    declared schemas, table readers, weather-file ingest, snapshot storage
    functions  column expressions (text cleansing, coordinates, calendar names)
    operators  reusable DataFrame operators (surrogate keys, SCD2, ranking, sessions)
    plans      the warehouse, document, graph and analytics plans
    streaming  streaming variants of the loads
    jobs       runnable jobs taking (spark, source_dir) and returning a DataFrame
"""

__version__ = "0.1.0"
