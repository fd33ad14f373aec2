"""Operators that turn raw documents and web pages into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Unless an operator states otherwise, null text
is treated as empty, each input row produces one output row (including duplicates and null ids),
other columns pass through unchanged, output columns overwrite input columns of the same name, and
empty input produces empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
