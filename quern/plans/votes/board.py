"""Election dashboard built from the current totals. Its size scales with cities and options, not vote volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    upper,
    when,
    zeroifnull,
)

from quern.functions.numbers import format_fixed_point, percent_share
from quern.operators.bounded import collect_bounded
from quern.plans.votes.catalog import Catalog
from quern.plans.votes.updates import CITY_KEY, CITY_OPTION_KEY

MAX_GRID_COLUMNS = 1000


def _aggregate_by_city(city_totals: DataFrame) -> DataFrame:
    # Order by log time first: a city's options may span topic partitions, and offsets are not comparable across them.
    recency = struct("logged_at", "log_offset")
    return city_totals.groupBy(*CITY_KEY).agg(
        max_by("city", recency).alias("city"),
        sort_array(collect_list(struct("vote_option", "vote_count"))).alias(
            "option_totals"
        ),
        F.sum("vote_count").alias("total_votes"),
        max_by("updated_at", recency).alias("updated_at"),
    )


def city_snapshots(city_totals: DataFrame) -> DataFrame:
    """Return one ranked row per city with its counts by option and the name and timestamp from its latest update."""
    rank = row_number().over(Window.orderBy(desc("total_votes"), *CITY_KEY))
    return (
        _aggregate_by_city(city_totals).withColumn("city_rank", rank).drop("city_key")
    )


def party_grid(city_totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per reporting city and party, filling missing vote counts with 0."""
    parties = collect_bounded(
        catalog.parties.orderBy("vote_option"), MAX_GRID_COLUMNS, "parties on a board"
    )
    letters = lit([party.letter for party in parties]).cast("array<string>")
    cells = (
        _aggregate_by_city(city_totals)
        .select(
            *CITY_KEY, "total_votes", posexplode(letters).alias("position", "letter")
        )
        .withColumn("vote_option", upper("letter"))
    )
    return cells.join(city_totals, list(CITY_OPTION_KEY), "left").select(
        "zip_code",
        col("city_key").alias("city"),
        "letter",
        (col("position") + 1).alias("column_no"),
        zeroifnull("vote_count").alias("votes"),
        col("total_votes").alias("city_total"),
    )


def party_results(
    overall_totals: DataFrame, city_totals: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each party's votes, share and leader flag, with the overall total, active city count and last update time.

    The overall total includes options that match no party, so the shares may sum to less than 100.
    """
    overall_total = overall_totals.agg(zeroifnull(F.sum("vote_count")))
    city_stats = _aggregate_by_city(city_totals).agg(
        struct(
            count_if(col("total_votes") > 0).alias("active_cities"),
            F.max("updated_at").alias("latest_update"),
        )
    )
    votes = zeroifnull("vote_count").cast("bigint")
    share = percent_share(votes, col("overall_total"))
    share_text = concat(
        when(share > 0, format_fixed_point(share, 1)).otherwise("0"), lit("% of votes")
    )
    rank = row_number().over(Window.orderBy(votes.desc(), "vote_option"))
    return (
        catalog.parties.join(overall_totals, "vote_option", "left")
        .withColumns(
            {"overall_total": overall_total.scalar(), "cities": city_stats.scalar()}
        )
        .select(
            "letter",
            votes.alias("votes"),
            share.alias("share_pct"),
            share_text.alias("share_text"),
            ((rank == 1) & (votes > 0)).alias("is_leader"),
            "overall_total",
            "cities.*",
        )
    )


def reconcile_totals(overall_totals: DataFrame, city_totals: DataFrame) -> DataFrame:
    """Compare each option's overall total with the sum of its city totals.

    Every city vote also counts towards the overall total, so a row that is not ``consistent`` indicates stale output.
    """
    city_sums = city_totals.groupBy("vote_option").agg(
        F.sum("vote_count").alias("city_votes"), count("*").alias("n_cities")
    )
    overall = overall_totals.select(
        "vote_option", col("vote_count").cast("bigint").alias("overall_votes")
    )
    joined = overall.join(city_sums, "vote_option", "full").fillna(0)
    return joined.withColumn("consistent", col("city_votes") <= col("overall_votes"))
