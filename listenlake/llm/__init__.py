"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``jobs`` applies them to a data
folder.  All operators accept extra columns, NULL and empty texts, repeated
rows and empty tables; each docstring says what comes out for them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
