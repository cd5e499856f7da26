"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator reads the full text and
treats null text as empty unless documented otherwise. Intermediate tables are written to
``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
