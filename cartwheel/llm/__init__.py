"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of texts (or vectors): toxicity
scores, piece encoding, language-model scores, benchmark overlap, token files,
secret spans, repeated passages, near-duplicates, surrogates for personal data
and nearest neighbours.  ``queries`` applies each to a folder of tables.

Operators take the id and text columns by name and ignore all others.
Words are runs of characters other than ASCII white space; where an operator
lower-cases, only A to Z change, so results do not depend on a locale.
"""

import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
