"""Rail timetable and delay analytics on Spark.

Downloaded GTFS archives and GTFS-realtime feeds are processed through bronze and silver tables into gold models,
which support punctuality, timetable and network reports. See README.md.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
