"""Training corpus preparation: filtering, deduplication, archiving, mixing and packing.

This subpackage is optional. It uses the shared helpers, but the rest of the library does not
import it.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
