"""Operators that turn raw documents and web pages into training data for language models.

Functions that run inside tasks are pickled by value and shipped with the job, so executors need
the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
