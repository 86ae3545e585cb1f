"""Text-corpus operators for language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables.  Functions that run inside tasks travel with
their code, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
