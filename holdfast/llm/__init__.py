"""Operators that turn a corpus of documents into training data for language models.

Documents have a bigint `doc_id` and a `text` column. Every operator follows these conventions:

- Null text is treated as empty, and text is never truncated.
- Each row is evaluated on its own text. Null and duplicate `doc_id` values pass through unchanged.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect processing. If an operator passes them through, any whose name
  collides with an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
