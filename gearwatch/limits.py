"""Per-task size limits. Each is a Spark config setting; none affects exact results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class ConfigLimit(NamedTuple):
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Number of consecutive rows of a series processed as one block.
BLOCK_ROWS = ConfigLimit("spark.gearwatch.blockRows", 4096)

# Maximum training points per cell in the neighbour join.
CELL_ROWS = ConfigLimit("spark.gearwatch.cellRows", 200_000)

# Maximum streaming query rows that a task compares with one model cell in the state store.
QUERY_ROWS = ConfigLimit("spark.gearwatch.questionRows", 50_000)

# Maximum distinct values buffered per group when computing an exact quantile.
QUANTILE_ROWS = ConfigLimit("spark.gearwatch.quantileRows", 250_000)

# Rows per join key sent to the same task in a salted join.
SALT_ROWS = ConfigLimit("spark.gearwatch.saltRows", 500_000)

# Maximum size of a logger export read as a single value; larger exports are read in byte ranges.
EXPORT_BYTES = ConfigLimit("spark.gearwatch.exportBytes", 16 * 2**20)
