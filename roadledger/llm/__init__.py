"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation with a general interface on DataFrames and one
job taking (session, folder with the corpus tables).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
