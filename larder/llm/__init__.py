"""Preparation of training text: encoding, deduplication, filtering and packing of documents.

Every module here stands alone over tables with ``doc_id`` and ``text`` (or ``url``)
columns; ``queries`` applies each one to whole tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
