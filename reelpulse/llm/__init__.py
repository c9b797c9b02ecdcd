"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Operators read only
their documented input columns, so extra columns never collide with internal ones. Operators that return documents pass
extra columns through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
