"""claimlake: layered claims-and-contracts processing on Apache Spark.

Delivered claim and contract feeds are landed as raw tables, typed into clean tables,
key-checked, and mapped into a serving table of transactions; reports, data-quality
checks, version history, incremental merges, exports and streaming jobs build on those
steps.  Everything runs as Spark DataFrame plans; Python runs on executors only for the
MD4 digest and caller-supplied resolvers.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with any Python function sent to executors (the digest UDF,
# resolvers), so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
