"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- a report has one row per input row, including duplicates and rows with a null ``doc_id``, and reads
  only its documented columns, so other columns cannot collide with its output columns;
- an operator that removes documents or text preserves the input columns, regardless of their names;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
