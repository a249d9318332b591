"""Warehouse batch jobs, organized by subject area.

In each subpackage, `queries` contains the entry points that take `(spark, data_dir)`, `sql` has
the equivalent DuckDB SQL for the tests, and the other modules implement the DataFrame
transformations.
"""
