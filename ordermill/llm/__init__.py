"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with an integer `doc_id` and a `text` column, and ignore other columns
unless documented otherwise. IDs may be null or duplicated: each row is treated as a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
