"""Operators that prepare text corpora for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text``. They pass other columns through;
a result column overwrites any input column with the same name (case-insensitive). Nothing else
in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

from plumbline.runtime import session

# Pickle these modules by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(session)
