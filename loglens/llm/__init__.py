"""Operators that turn a raw text corpus into training data for language models.

They filter pages and documents, remove duplicates, repeated text and benchmark passages, mask PII and
secrets, format conversations and mix sources. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
