"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Site-level operators also
take the name of a site column. Unless documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Reports return one row per input row, even for duplicate rows and null or duplicate IDs.
- Other columns are never read. Reports drop them and filters pass them through, regardless of
  their names.
- An empty corpus returns an empty result with the usual schema.
- Results do not depend on how the corpus is partitioned.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
