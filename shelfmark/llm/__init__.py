"""Operators that prepare a text corpus for training a language model.

Each takes documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- there is one output row per input row, so duplicates are preserved and empty input yields empty output;
- other input columns are never read, so their names and nulls do not matter. When they are passed through, an output
  column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
