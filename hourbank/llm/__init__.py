"""Training-data operators: mixing, archives, search, tokens, scoring and text classification.

Functions of this package run inside Spark tasks.  They are shipped with each
task by value, so executors need Spark, numpy and pyarrow but no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
