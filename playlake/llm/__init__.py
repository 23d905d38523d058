"""Text corpus and embedding preparation for LLM training. The rest of the library does not depend on this package.

Operators expect fixed input column names: `doc_id` and `text`, `vec_id` and `embedding`, or `page_id`, `url` and
`html`. IDs are integers. Extra columns never cause name conflicts: operators that return the input rows pass them
through, and operators that return a report ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
