"""Operators that prepare text, vectors and web pages for model training.

Python code that runs inside tasks is sent with them, so executors need the
third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
