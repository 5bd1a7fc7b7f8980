"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Operators read only their documented
columns. Those that return full rows pass all other columns through, regardless of name, and added
columns overwrite input columns of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
