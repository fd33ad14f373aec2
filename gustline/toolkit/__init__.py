"""Domain-independent Spark utilities for data skew, ordering, quantiles and scratch storage."""
