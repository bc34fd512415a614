"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

This subpackage is optional. It uses the library's shared helpers, but nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so the package does not need to be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
