"""Text corpus preparation for language model training. Nothing else in the library depends on this subpackage."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only third-party packages installed, as with the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
