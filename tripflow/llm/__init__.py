"""Text preprocessing for language models: extract, score, deduplicate and mix a corpus.

Every operator takes a DataFrame and returns it with additional columns. An output column overwrites
any input column of the same name; all other columns pass through, regardless of name. Empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that code ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
