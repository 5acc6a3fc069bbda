"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that also write datasets accept an ``output_dir``, which defaults to a new directory in
shared storage. Each module has a companion ``<module>_sql`` with reference implementations in
DuckDB SQL, written for clarity rather than scale. The tests compare query results against them.
"""
