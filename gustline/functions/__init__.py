"""Column expressions built from Spark's built-in functions. None of them triggers a job.

Most take column names and are written as a single SQL expression, because each ``Column`` operator
costs about a dozen Py4J calls, which adds up to seconds in a job that builds many query plans.
"""
