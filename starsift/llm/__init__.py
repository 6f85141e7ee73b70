"""Operators that turn a table of documents into training data for language models.

Each document has a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Texts are processed in full, without truncation.
- A null ``doc_id`` is treated as a regular ID. Rows with the same ID and text get the same result,
  while rows with the same ID but different text are distinct documents.
- Operators that return the input columns overwrite any that share a name with an output column.
  All other columns pass through unchanged, regardless of their names.
- Empty input produces an empty result with the expected schema.

``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
