"""Convert raw device samples to physical units and LED bar levels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from quern.functions.numbers import clamp, divide_toward_zero, is_present, rescale
from quern.functions.times import to_micros, period_start
from quern.operators.running import forward_fill
from quern.plans.sensors.messages import DEVICE_KEY
from quern.workspace import materialize

SAMPLE_ORDER = ("ts", "sample_id")

# Maximum code and full-scale voltage of the 10-bit analog-to-digital converter (ADC).
MAX_CODE, FULL_SCALE_VOLTS = 1023, 5

# Light probe response curve: lux at 0 V, exponential decay per volt, and maximum reported lux.
LUX_AT_ZERO_VOLTS = 25000
LUX_DECAY = 3.57
MAX_LUX = 15000

# CO2 sensor PWM output: cycle length and idle margin in ms, ppm per ms, calibration offset and limits.
CO2_CYCLE_MS = 1004
CO2_MARGIN_MS = 2
CO2_PPM_PER_MS = 5
CO2_OFFSET_PPM = -1178
MIN_CO2_PPM = 400
MAX_CO2_PPM = 5000

# Dust sensor measurement period and cubic polynomial coefficients, highest degree first.
DUST_PERIOD = timedelta(seconds=30)
DUST_CURVE = (1.1, -3.8, 520, 0.62)

# Sentinel value reported for a disconnected temperature probe.
UNPLUGGED_CELSIUS = -127

# Output and input ranges for the LED bars and the noise scale. Temperature and humidity are in tenths.
BAR_LEDS, NOISE_LEVELS = (0, 8), (1, 10)
AMPLITUDE_RANGE = (0, 200)
TEMPERATURE_RANGE = (150, 350)
HUMIDITY_RANGE = (200, 800)

# Candidate resistors for the light probe's voltage divider, in ohms.
DIVIDER_CANDIDATES = (
    10,
    22,
    47,
    100,
    220,
    470,
    1_000,
    2_200,
    4_700,
    10_000,
    22_000,
    36_010,
    47_000,
    100_000,
    220_000,
    470_000,
    1_000_000,
    2_200_000,
    4_700_000,
    10_000_000,
)


def adc_to_volts(adc_code: Column) -> Column:
    """Convert an ADC code to volts."""
    return adc_code / MAX_CODE * FULL_SCALE_VOLTS


def adc_to_lux(adc_code: Column) -> Column:
    """Convert a light probe ADC code to lux."""
    return clamp(
        LUX_AT_ZERO_VOLTS * exp(-LUX_DECAY * adc_to_volts(adc_code)), 0, MAX_LUX
    )


def co2_ppm(adc_code: Column) -> Column:
    """Convert a CO2 sensor ADC code to a calibrated concentration in ppm."""
    low_ms = CO2_CYCLE_MS * (1 - adc_code / MAX_CODE)
    raw_ppm = clamp((low_ms - CO2_MARGIN_MS) * CO2_PPM_PER_MS, 0, MAX_CO2_PPM).cast(
        "int"
    )
    return clamp(raw_ppm + CO2_OFFSET_PPM, MIN_CO2_PPM, MAX_CO2_PPM)


def dust_ugm3(pulse_us: Column) -> Column:
    """Convert one period's total pulse duration to a dust concentration.

    The ratio matches the on-device calculation: milliseconds divided by seconds, as a percentage.
    """
    ratio = pulse_us / 1000 / DUST_PERIOD.total_seconds() * 100
    cubic, quadratic, linear, constant = DUST_CURVE
    return greatest(
        cubic * ratio**3 + quadratic * ratio**2 + linear * ratio + constant, lit(0.0)
    )


def aggregate_dust_pulses(distinct_samples: DataFrame) -> DataFrame:
    """Count samples and sum pulse durations per device and measurement period."""
    return distinct_samples.groupBy(
        *DEVICE_KEY, period_start("ts", DUST_PERIOD).alias("period_start")
    ).agg(
        count("*").alias("n_samples"),
        zeroifnull(F.sum("low_pulse_us")).alias("pulse_us"),
    )


def with_running_dust(df: DataFrame, distinct_samples: DataFrame) -> DataFrame:
    """Add ``dust``: the concentration from the device's last completed period with samples, or 0 if there is none.

    Each period's value is timestamped at the end of the period and forward-filled from there.
    """
    period_end = timestamp_micros(
        unix_micros("period_start") + to_micros(DUST_PERIOD)
    ).alias("ts")
    min_sample_id = lit(-(2**63)).alias("sample_id")
    dust_readings = aggregate_dust_pulses(distinct_samples).select(
        *DEVICE_KEY, period_end, min_sample_id, dust_ugm3(col("pulse_us")).alias("dust")
    )
    timeline = materialize(
        df.withColumn("is_sample", lit(True)).unionByName(
            dust_readings, allowMissingColumns=True
        )
    )
    filled = forward_fill(timeline, DEVICE_KEY, SAMPLE_ORDER, ["dust"])
    return filled.where("is_sample").drop("is_sample").fillna(0.0, "dust")


def amplitude(burst: Column) -> Column:
    """Return the peak-to-peak amplitude of a burst of microphone ADC codes, or null if it has none."""
    return array_max(burst) - array_min(burst)


def noise_level(peak_to_peak: Column) -> Column:
    """Rescale an amplitude to a noise level from 1 to 10."""
    return rescale(peak_to_peak, AMPLITUDE_RANGE, NOISE_LEVELS)


def deduplicate_samples(samples: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the IDs and ``columns``, then deduplicate. Resent samples are exact copies, so other columns need no shuffle."""
    return samples.select("sample_id", "device_id", *columns).distinct()


def calibrate_light_and_co2(samples: DataFrame) -> DataFrame:
    """Convert each sample's light reading to volts, lux and LED bar level, and its CO2 reading to ppm."""
    light_raw = col("light_raw")
    return deduplicate_samples(samples, "light_raw", "co2_raw").select(
        "sample_id",
        "device_id",
        adc_to_volts(light_raw).alias("light_volts"),
        adc_to_lux(light_raw).alias("light_lux"),
        rescale(floor(adc_to_lux(light_raw)), (0, MAX_LUX), BAR_LEDS).alias(
            "light_leds"
        ),
        co2_ppm(col("co2_raw")).alias("co2_ppm"),
    )


def compute_burst_levels(samples: DataFrame) -> DataFrame:
    """Compute the amplitude, noise level and LED bar level of each sample's microphone burst."""
    burst = col("sound_burst")
    n_codes = zeroifnull(array_size(array_compact(burst)))
    return deduplicate_samples(
        samples, n_codes.alias("n_codes"), amplitude(burst).alias("amplitude")
    ).withColumns(
        {
            "noise_level": noise_level(col("amplitude")),
            "sound_leds": rescale(col("amplitude"), AMPLITUDE_RANGE, BAR_LEDS),
        }
    )


def forward_fill_probes(distinct_samples: DataFrame) -> DataFrame:
    """Add ``temperature`` and ``humidity``, forward-filled from the device's last valid readings and defaulting to 0.

    ``temperature_held`` and ``humidity_held`` flag samples whose own reading was missing or invalid.
    """
    temperature_c = col("temperature_c")
    humidity_pct = col("humidity_pct")
    valid_values = {
        "temperature": when(
            is_present(temperature_c) & (temperature_c != UNPLUGGED_CELSIUS),
            temperature_c,
        ),
        "humidity": when(is_present(humidity_pct), humidity_pct),
    }
    readings = distinct_samples.withColumns(
        valid_values
        | {f"{probe}_held": value.isNull() for probe, value in valid_values.items()}
    )
    return forward_fill(readings, DEVICE_KEY, SAMPLE_ORDER, list(valid_values)).fillna(
        0.0, list(valid_values)
    )


def compute_probe_levels(samples: DataFrame) -> DataFrame:
    """Return each sample's forward-filled temperature and humidity with their LED bar levels."""

    def to_led_level(probe: str, tenths_range: tuple[int, int]) -> Column:
        return rescale(floor(col(probe) * 10), tenths_range, BAR_LEDS).alias(
            f"{probe}_leds"
        )

    return forward_fill_probes(
        deduplicate_samples(samples, "ts", "temperature_c", "humidity_pct")
    ).select(
        "sample_id",
        "device_id",
        "temperature",
        "humidity",
        "temperature_held",
        "humidity_held",
        to_led_level("temperature", TEMPERATURE_RANGE),
        to_led_level("humidity", HUMIDITY_RANGE),
    )


def evaluate_divider_candidates(
    samples: DataFrame, candidates: Sequence[int] = DIVIDER_CANDIDATES
) -> DataFrame:
    """Count the distinct ADC codes that each device's probe resistances would produce with each candidate resistor.

    Codes are aggregated into 64-bit bitmaps, so each task shuffles at most 16 rows per device and resistor.
    """
    resistor = col("r2_ohms")
    full_scale = MAX_CODE * resistor
    # Any resistance above full scale gives code 0, so cap it to keep the sum from overflowing.
    adc_code = divide_toward_zero(
        full_scale, least("probe_ohms", full_scale) + resistor
    )
    rank_window = Window.partitionBy("device_id").orderBy(desc("n_codes"), resistor)
    return (
        samples.where(col("probe_ohms") > 0)
        .withColumn("r2_ohms", explode(lit(list(candidates)).cast("array<bigint>")))
        .withColumn("code", adc_code)
        .groupBy("device_id", resistor, expr("code div 64"))
        .agg(bit_or(expr("shiftleft(1L, int(code % 64))")).alias("reached"))
        .groupBy("device_id", resistor)
        .agg(F.sum(bit_count("reached")).alias("n_codes"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
