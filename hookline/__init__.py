"""hookline: email risk analytics on Spark.

Clean a labelled mail corpus, derive sender, keyword and TF-IDF features,
train and calibrate linear classifiers, evaluate them, and score message
tables, files and streams with a verdict, explanation and warnings.

The package's Python functions (the few Arrow UDFs and per-partition
helpers) are pickled by value, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.3.0"
