"""Prepare a text corpus for language-model training: extraction, cleaning, search, tokenisation and packing.

Nothing else in the library depends on this package. `queries` applies each operator to a folder of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
