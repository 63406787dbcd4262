"""Entry points that run each job and report against a directory of the standard tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. It never writes to ``data_dir``: job outputs
go to a new directory under the session's checkpoint directory. Each module has a companion ``_sql``
module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
