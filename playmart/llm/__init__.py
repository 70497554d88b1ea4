"""Operators that turn a web corpus into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Operators that add columns preserve the existing ones, overwriting
any with the same name as an output column. Texts are never truncated, and empty input produces empty output.
Intermediate tables are materialized in the shared folder, so losing an executor loses only its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
