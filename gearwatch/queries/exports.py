"""Queries over the logger CSV exports archived in the ``logger_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators.ordering import with_position_nulls_last
from gearwatch.plans import density, logger_exports, reconstruction
from gearwatch.plans.feeds import get_earliest_records, get_latest_records
from gearwatch.queries import new_output
from gearwatch.schema import CHANNELS, SAMPLE_KEY, TURBINE_KEY
from gearwatch.sources.exports import read_exports, unpack_exports
from gearwatch.sources.tables import read_table
from gearwatch.staging import new_scratch_path, cleanup_staged_tables


def _unpack_archive(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_path(spark, "exports")
    unpack_exports(read_table(spark, data_dir, "logger_files"), export_dir)
    return export_dir


@cleanup_staged_tables
def csv_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line into a typed row with a status; invalid lines are also quarantined."""
    files = read_table(spark, data_dir, "logger_files")
    return logger_exports.parse_with_quarantine(files, new_output(spark)).drop("text")


@cleanup_staged_tables
def csv_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each export are numeric and would be selected as features."""
    return logger_exports.column_profile(read_table(spark, data_dir, "logger_files"))


@cleanup_staged_tables
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files for invalid lines, missing values, missing columns and duplicate uploads."""
    return logger_exports.audit(read_table(spark, data_dir, "logger_files"))


@cleanup_staged_tables
def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with no malformed lines, keeping the first record per turbine and timestamp."""
    files = read_exports(spark, _unpack_archive(spark, data_dir))
    deduplicated = get_earliest_records(
        logger_exports.strict_feed(files, new_output(spark))
    )
    series = with_position_nulls_last(deduplicated, TURBINE_KEY)
    return series.select(*TURBINE_KEY, "pos", "ts", "reading_id.*", *CHANNELS)


@cleanup_staged_tables
def csv_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and save all usable lines, keeping the last record per turbine and timestamp."""
    files = read_exports(spark, _unpack_archive(spark, data_dir))
    output = new_output(spark)
    deduplicated = get_latest_records(
        logger_exports.lenient_feed(files, output), keep=["is_anomaly"]
    )
    readings = deduplicated.select(*SAMPLE_KEY, "reading_id.*", *CHANNELS, "is_anomaly")
    return output.store("readings.parquet", readings)


@cleanup_staged_tables
def csv_density_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save density models from a directory of exports, then flag the readings."""
    export_dir = _unpack_archive(spark, data_dir)
    output = new_output(spark)
    feed = logger_exports.strict_feed(read_exports(spark, export_dir), output)
    return density.train(feed, output, source=density.Source(export_dir, "timestamp"))


@cleanup_staged_tables
def csv_reconstruction_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the engineered feature table from a directory of exports."""
    files = read_exports(spark, _unpack_archive(spark, data_dir))
    output = new_output(spark)
    return reconstruction.preprocess(logger_exports.lenient_feed(files, output), output)


@cleanup_staged_tables
def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the earliest record of each sample to CSV and read it back losslessly."""
    return logger_exports.publish_csv(
        read_table(spark, data_dir, "readings"), new_output(spark)
    )
