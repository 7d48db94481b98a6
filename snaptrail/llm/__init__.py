"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame of documents and returns each input
row exactly once, with additional columns. All operators follow these rules:

* Null text is treated as empty, and text is never truncated.
* Ids may be null or duplicated. A duplicate row counts as another copy of its document.
* Other columns pass through unchanged, except that an added column replaces one of the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
