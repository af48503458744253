"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is
treated as empty, extra columns may have any name, and an empty input produces an empty result.
Nothing else in the library depends on this package. See README.md in this directory for usage.
"""

from pyspark import cloudpickle

import orderlake

# Pickle helpers by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(orderlake)
