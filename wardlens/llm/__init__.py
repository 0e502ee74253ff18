"""Operators that prepare a text corpus for training a language model.

A *documents* table has at least the columns ``doc_id`` and ``text``. A *word* is a token delimited
by ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
