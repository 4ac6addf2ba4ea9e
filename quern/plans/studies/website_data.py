"""Website dataset: ARFF conversion, categorical feature profiling and labelling."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from quern.learning.examples import MAX_CLASSES, Examples
from quern.learning.features import passthrough_features, with_row_ids
from quern.learning.profile import contingency_table, modes_by_label, value_counts
from quern.operators.bounded import collect_bounded
from quern.operators.near_neighbours import find_approx_neighbours
from quern.sources import files
from quern.sources.arff import read_arff
from quern.sources.csv_files import read_csv, read_named_csv, write_csv
from quern.workspace import materialize

log = logging.getLogger(__name__)

SITE_ID, VERDICT = "site_id", "verdict"
LEGITIMATE, PHISHING = 1, -1
CLASS_NAMES = ["Phishing", "Legitimate"]


def site_feature_columns(sites: DataFrame, verdict: str = VERDICT) -> list[str]:
    """Return all column names except the site ID and the verdict."""
    return [name for name in sites.columns if name not in (SITE_ID, verdict)]


def is_legitimate(verdict: str = VERDICT) -> Column:
    """Return the binary label: 1 for a legitimate site and 0 for any other verdict."""
    return (col(verdict) == LEGITIMATE).cast("int")


def site_examples(
    sites: DataFrame, seed: int | None = None, verdict: str = VERDICT
) -> Examples:
    """Build labelled examples from the sites without nulls. Pass a seed to enable train/test splitting."""
    specs = passthrough_features(site_feature_columns(sites, verdict))
    label = lit(CLASS_NAMES)[is_legitimate(verdict)]
    return Examples.of(
        with_row_ids(sites.dropna(), SITE_ID), SITE_ID, label, specs, CLASS_NAMES, seed
    )


def find_similar_sites(sites: DataFrame, k: int = 5) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each site with no missing features, ranked by exact distance."""
    features = site_feature_columns(sites)
    point = array(*features).cast("array<double>")
    points = sites.dropna(subset=features).select(
        col(SITE_ID).alias("row_id"), point.alias("point")
    )
    neighbours = find_approx_neighbours(points, k).select(
        "row_id", posexplode("neighbours").alias("place", "neighbour")
    )
    return neighbours.select(
        col("row_id").alias(SITE_ID),
        (col("place") + 1).alias("neighbour_rank"),
        col("neighbour.row_id").alias("neighbour_id"),
        "neighbour.distance",
    )


def read_sites(
    spark: SparkSession, csv_path: str, verdict: str = VERDICT, data_type: str = "int"
) -> DataFrame:
    """Read a CSV with a header, parsing its numeric codes as ``data_type``. The verdict column is required."""
    return read_named_csv(
        spark, csv_path, {verdict: data_type}, {SITE_ID: "bigint"}, others=data_type
    )


def convert_arff(spark: SparkSession, arff_path: str, csv_path: str) -> DataFrame:
    """Convert an ARFF dataset to CSV with a header, overwriting any previous output, and read it back."""
    df = read_arff(spark, arff_path)
    write_csv(df, csv_path)
    return read_csv(spark, csv_path, df.schema)


def run_feature_profile(
    spark: SparkSession,
    csv_path: str,
    arff_path: str,
    output_dir: str,
    verdict: str = VERDICT,
) -> DataFrame:
    """Return each categorical feature's distinct values and its mode for each verdict.

    Reads the converted CSV if it exists, otherwise the ARFF file, and writes the underlying contingency table.
    """
    if files.exists(spark, csv_path):
        sites = read_sites(spark, csv_path, verdict)
    elif files.exists(spark, arff_path):
        sites = read_arff(spark, arff_path)
    else:
        raise FileNotFoundError(f"Neither {csv_path} nor {arff_path} exists.")
    if verdict not in sites.columns:
        raise ValueError(f"Column {verdict} not present in {arff_path}")

    features = site_feature_columns(sites, verdict)
    counts = materialize(value_counts(sites, features, verdict))
    verdicts = collect_bounded(
        counts.select(verdict).dropna().distinct(), MAX_CLASSES, "verdicts"
    )
    log.info("Distinct verdicts: %s", sorted(value for (value,) in verdicts))
    counts_by_verdict = contingency_table(counts, verdict).orderBy(
        "feature", verdict, "feature_value"
    )
    write_csv(counts_by_verdict, f"{output_dir}/counts_by_verdict")
    return modes_by_label(
        counts,
        features,
        verdict,
        {"mode_legitimate": LEGITIMATE, "mode_phishing": PHISHING},
    )
