"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries with exact results have a matching ``..._SQL`` constant: a reference implementation in
DuckDB SQL over views named after the tables. The tests compare the two. A ``..._OF`` constant is
a reference SQL template with a placeholder for its input, filled in with ``format``.
"""
