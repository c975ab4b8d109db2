"""Prepare text corpora for language model training: scoring, deduplication, mixing and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, and follow these conventions:

- Other columns are ignored, regardless of name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Documents are processed whole. Task memory scales with the longest document, not the corpus size.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles duplicate rows and null ids. Words, shingles and passages are
identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
