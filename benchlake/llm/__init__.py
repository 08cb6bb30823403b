"""Preparing text corpora for language-model training: duplicates, filters, scores, mixing and packing.

Functions of this package that run on executors travel with their code, so the
executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
