"""termsmith: build curated text-to-term mapping sets with Spark.

The package's own functions (the few pandas UDFs included) are shipped to
Python workers by value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
