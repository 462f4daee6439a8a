"""Operators that turn a corpus of web documents into training data for language models.

``url_filter``       allow or block pages using URL pattern rules
``language``         detect each document's language
``quality``          score document quality using positive-unlabeled learning
``near_duplicates``  cluster near-duplicate documents by word shingle overlap
``line_dedup``       remove lines within a small edit distance of an earlier line
``fingerprints``     compare texts using compression-based phrase fingerprints
``decontamination``  find documents that contain benchmark items, including reordered ones
``token_counts``     count unigram tokenizer tokens without materializing them
``mixing``           sample from sources in configured proportions
``token_files``      read and write token ids as bit-packed files

Documents have ``doc_id`` (bigint) and ``text`` columns. Operators select only the columns they
need, so extra columns never cause name collisions. Null text is treated as empty, invalid UTF-8 is
decoded as U+FFFD, texts are never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
