"""Training data preparation for language models.

Each operator documents its required input columns. Any other column, regardless of its name, is
ignored or passed through unchanged. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
