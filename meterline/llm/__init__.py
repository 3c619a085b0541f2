"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Per-document operators add columns to it, replacing any of the same name. The others return a
narrow table keyed by ``doc_id`` and ignore extra input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its Python code ships with each task. Executors need numpy,
# pandas, pyarrow and the other dependencies, but not meterline itself. Code that runs in a task
# must therefore not use any meterline module outside this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
