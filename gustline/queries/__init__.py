"""Predefined queries over a dataset directory.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that run a job
use a temporary warehouse in scratch space and return the job's stored output. Each module has a
companion module of equivalent DuckDB SQL, which the tests use as a reference.
"""
