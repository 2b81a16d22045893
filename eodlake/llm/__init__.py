"""Preparation of text corpora for language models: cleaning, deduplication, scanning and mixing.

Functions that run inside Spark tasks are sent to the executors with the task, so these need numpy,
pyarrow and xxhash, but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
