"""Operators that turn raw documents into training data for language models.

A *documents* DataFrame has an integer ``doc_id`` and a string ``text``. Additional columns may have
any name. Operators that return them pass them through unchanged, unless an output column of the
same name overwrites one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
