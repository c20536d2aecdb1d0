"""Operators that turn a raw text corpus into training data.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and null IDs sort last;
- documents are processed whole, so several copies of a document must fit in a task's memory;
- rows with the same ID but different text are distinct documents of equal rank;
- other columns are ignored regardless of name, and empty input produces empty output.

Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor only
reruns its active tasks. The input is read more than once and must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
