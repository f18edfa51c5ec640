"""Operators that prepare text corpora for training language models.

Every operator takes a ``documents`` DataFrame with ``doc_id`` and ``text``, and handles edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* A document is identified by its id and text together. Rows that match on both count as one document, and each of
  them gets that document's result. Where order matters, ids are sorted ascending with nulls last.
* Other columns pass through unchanged, unless a result column of the same name overwrites them.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
