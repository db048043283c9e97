"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
