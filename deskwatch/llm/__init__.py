"""Operators that prepare a text corpus for training language models.

Most take a DataFrame and return it with result columns added. A result column replaces an
input column of the same name, and all other columns pass through, regardless of their names.
``queries`` runs each operator over a data directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with the UDFs, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
