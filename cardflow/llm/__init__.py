"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with ``doc_id`` and ``text`` and return it with additional columns.
Existing columns pass through unless overwritten by a new column of the same name. Empty input produces
empty output. Words are delimited by the six ASCII whitespace characters.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
