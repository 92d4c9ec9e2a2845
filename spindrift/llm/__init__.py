"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a bigint `doc_id` and a string `text`; some also read
`source` and `lang`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package with each task so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
