"""Predefined queries over a directory of wiki tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table in
:mod:`linkcorpus.queries.tables`. Queries that store their result write it to the shared scratch
directory unless a path is given.

The ``*_SQL`` constants are reference implementations in DuckDB SQL and are not designed to scale.
The tests compare each query against its reference SQL.
"""
