"""Text and embedding preprocessing for language model training.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id` and
`embedding`. Other columns are never read, regardless of name. `queries` applies each operator to
a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
