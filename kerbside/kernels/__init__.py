"""NumPy kernels that run inside a Spark task, on one tile of bounded size.

Spark partitions the data into tiles and combines the results; see ``operators.tiles``. These modules
are pickled by value with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
