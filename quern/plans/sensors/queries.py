"""Sensor report queries over a data directory with the ``sensor_messages`` and ``device_samples`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quern.plans.sensors import calibration, cloud, history, levels, publish, wide_log
from quern.sources.tables import read_table
from quern.workspace import create_scratch_folder


def sensor_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each device's last known values at every message."""
    return history.latest_values(read_table(spark, data_dir, "sensor_messages"))


def sensor_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its sensor's trailing 24-hour statistics."""
    return history.compute_trailing_stats(
        read_table(spark, data_dir, "sensor_messages")
    )


def sensor_day_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the dashboard's 24-hour graphs."""
    return history.build_history_graph(read_table(spark, data_dir, "sensor_messages"))


def co2_quality_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each room's consecutive messages with the same air quality grade into periods."""
    return history.air_quality_periods(read_table(spark, data_dir, "sensor_messages"))


def indoor_climate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's climate index and grade after every reading."""
    return history.climate_index(read_table(spark, data_dir, "sensor_messages"))


def sensor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quartiles for each sensor across all devices."""
    return history.daily_quartiles(read_table(spark, data_dir, "sensor_messages"))


def sensor_alarm_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an alarm level and display text to every CO2, dust and gas reading."""
    return levels.classify_alarm_levels(read_table(spark, data_dir, "sensor_messages"))


def gauge_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's readings by gauge colour."""
    return levels.gauge_colour_counts(read_table(spark, data_dir, "sensor_messages"))


def binary_state_invert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert every switch state and flag whether it is available."""
    return levels.invert_switch_states(read_table(spark, data_dir, "sensor_messages"))


def cloud_envelope_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cloud envelope for every complete all-sensor message."""
    return cloud.build_envelopes(read_table(spark, data_dir, "sensor_messages"))


def adc_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw light and CO2 ADC codes to volts, lux, LED bar height and ppm."""
    return calibration.calibrate_light_and_co2(
        read_table(spark, data_dir, "device_samples")
    )


def sound_burst_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amplitude, noise level and LED bar height of every microphone burst."""
    return calibration.compute_burst_levels(
        read_table(spark, data_dir, "device_samples")
    )


def probe_dropout_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill failed temperature and humidity readings with the last valid value."""
    return calibration.compute_probe_levels(
        read_table(spark, data_dir, "device_samples")
    )


def divider_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare divider resistors per device and flag the one that yields the most distinct ADC codes."""
    return calibration.evaluate_divider_candidates(
        read_table(spark, data_dir, "device_samples")
    )


def device_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw device samples as per-sensor messages and return those messages."""
    samples = read_table(spark, data_dir, "device_samples")
    return publish.run_device_publish(
        samples, create_scratch_folder(spark, "device-publish")
    )


def device_to_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw device samples as messages and return the wide log built from them."""
    samples = read_table(spark, data_dir, "device_samples")
    return wide_log.run_device_to_log(
        samples, create_scratch_folder(spark, "device-log")
    )
