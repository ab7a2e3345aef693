"""Prepare a text corpus for training language models: label, score, deduplicate, mix and tokenize.

Most operators take a DataFrame and return it with output columns added. An input column with the
same name as an output column is overwritten; all others pass through, regardless of their names.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
