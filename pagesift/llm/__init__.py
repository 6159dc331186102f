"""Operators that turn a table of documents into training data for language models.

Every operator takes ``documents`` with the columns ``doc_id`` and ``text``. Unless documented otherwise,
null text is treated as empty, ids may be null or duplicated, each input row produces one output row, and
an empty table produces an empty result. Other columns, regardless of name, are ignored by operators that
score rows and passed through unchanged by operators that select rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
