"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Operators that annotate or filter documents
preserve other columns, overwriting any that share a name with an output column. Operators that
return a report ignore other columns. Null text is treated as an empty string, and empty input
produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
