"""Ready-made queries: each function takes a session and a folder of tables and returns a
DataFrame.  Modules group queries by workload; ``*_SQL`` constants beside them state the same
results in DuckDB SQL over views named after the tables."""
