"""Ready-to-run plans: functions that take ``(spark, data_dir)`` and return a DataFrame.

A plan reads its inputs from a data directory (see ``sources.datasets``), runs one of the library's
jobs or reports, and returns the result. Its keyword arguments default to the February 2025 period
close. Plans that write data do so under ``output_dir``, or a new temporary directory by default,
and return the data read back from there.

Most plans have an accompanying ``NAME.sql`` with an equivalent reference query in DuckDB SQL. The
tests compare the two results.
"""
