"""Operators that prepare a text corpus for training a language model.

A *documents* table has ``doc_id`` and ``text`` columns. Unless documented otherwise, null text
is treated as empty, every input row gets a result (including duplicates and rows with no id), and
an output column overwrites any input column of the same name.

The rest of the library does not depend on this package. Its executor-side code is pickled by
value, so executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
