"""Operators that turn a document corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Each text is processed in full. Task memory scales with the longest text, not with corpus size.
- Operators that compare documents require IDs and skip rows with a null ID.
- Rows with the same ID are assumed to be exact duplicates. Each operator documents how it counts them.
- Other columns are ignored. When they are passed through, an output column overwrites any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
