"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with `doc_id` and `text`, and follow these conventions:

- They return one row per input row. Empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document is identified by its id and text. Rows that match on both are the same document and get
  the same result. Rows that share only the id are different documents. Null ids sort first.
- All other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed. Code that runs on
# executors must therefore not call anything from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
