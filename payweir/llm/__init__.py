"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; :mod:`payweir.llm.queries` applies them to
a data directory. Documents have at least ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
