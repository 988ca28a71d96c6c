"""Preparing text corpora for language models: tokens, quality, privacy, duplicates and scoring.

Each module holds one operator on DataFrames and the job that applies it to a
``documents`` table (``doc_id``, ``text``, ``source``, ...). Nothing else in
the library depends on this subpackage.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
