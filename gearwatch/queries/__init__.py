"""Predefined queries over the fleet tables: ``query(spark, data_dir)`` returns a DataFrame.

Each query is self-contained: it trains any model it needs and writes any output to a new directory
under ``spark.checkpoint.dir``. To configure paths and parameters, use ``gearwatch.plans`` and
``gearwatch.streaming``.
"""

import logging

from pyspark.sql import SparkSession

from gearwatch.sources.datasets import OutputFolder
from gearwatch.staging import new_scratch_path

log = logging.getLogger(__name__)


def new_output(spark: SparkSession) -> OutputFolder:
    path = new_scratch_path(spark, "output")
    log.info("models and reports go to %s", path)
    return OutputFolder(spark, path)
