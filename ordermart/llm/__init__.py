"""Operations that prepare a text corpus for training: deduplication, privacy, mixing, packing.

Every operator takes a DataFrame of documents and reads only the columns it names, so other
columns may be present under any name.  Each module states what its operator returns for NULL
texts and ids, empty tables, ties and repeated rows.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
