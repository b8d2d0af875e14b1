"""Prepare text corpora for language model training: filter, deduplicate, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated.
- A *word* is a run of characters other than ASCII whitespace.
- Rows that share a ``doc_id`` represent the same document, and each row gets its result.
- Other columns are ignored. If an operator passes them through, an output column overwrites an
  input column of the same name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
