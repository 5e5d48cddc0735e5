"""Jobs that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors) and, beside it, a
ready-made job of ``(spark, tables_dir)``.  Operators take column names as arguments, carry any
other columns along and replace columns that have the name of one of their outputs.

The package's functions travel to the executors with the tasks that use them, so that executors
need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
