"""Research-portfolio analytics on Apache Spark.

Publications are assigned to organisational units and aggregated into a unit x concept x year panel,
which is used to compute each unit's specialisation, growth, critical mass and gaps.
"""

import sys

from pyspark import cloudpickle

from gapfolio.errors import InputError
from gapfolio.settings import Settings

__all__ = ["InputError", "Settings"]

# Pickle the few Python helpers that run inside tasks by value, so executors need numpy,
# pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
