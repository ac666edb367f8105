"""millrace: Spark batch and streaming jobs for log, weather, friend-graph and record data.

The package is organised by role:

- ``functions``  column expressions (tokenising, fixed-width fields, number rules, charsets)
- ``sources``    readers that turn files and tables into DataFrames of lines or rows
- ``sinks``      writers for key/value text, bulk index documents and landed tables
- ``operators``  DataFrame -> DataFrame building blocks, one module per workload
- ``plans``      ready-made queries over a folder of tables, one function per query
- ``streaming``  Structured Streaming and incremental versions of the batch jobs

Every operator is written with built-in Spark SQL expressions, gives the same answer under any
partitioning, and never gathers data rows on the driver.
"""

__version__ = "0.1.0"
