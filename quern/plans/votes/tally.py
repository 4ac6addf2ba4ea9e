"""Overall and per-city vote counts. `count_votes` and `enrich_totals` are also used by the streaming job."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    lag,
    least,
    lit,
    size,
    split,
    struct,
    substr,
    upper,
    when,
    zeroifnull,
)

from quern.functions.text import has_text
from quern.functions.times import period_start
from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.plans.votes.catalog import Catalog
from quern.workspace import materialize

TALLY_KEY = ("scope", "city_topic", "vote_option")
# Published totals are 32-bit integers, so larger counts are capped at this value.
MAX_PUBLISHED_COUNT = 2**31 - 1
MINUTE = timedelta(minutes=1)


def explode_scopes(votes: DataFrame) -> DataFrame:
    """Emit a 'global' scope row for each vote, plus a 'city' scope row if it has a city topic."""
    scopes = when(has_text("city_topic"), lit(["global", "city"])).otherwise(
        lit(["global"])
    )
    scoped_votes = votes.withColumn("scope", explode(scopes))
    return scoped_votes.withColumn(
        "city_topic", when(col("scope") == "city", col("city_topic"))
    )


def count_votes(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute global and per-city vote counts, plus any ``extra_aggs``, in a single aggregation."""
    return (
        explode_scopes(votes)
        .groupBy(*TALLY_KEY)
        .agg(count("*").alias("vote_count"), *extra_aggs)
    )


def _output_key() -> Column:
    return concat_ws(":", "city_topic", "vote_option")


def enrich_totals(counts: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the output key and catalog city details for publishing. The city name falls back to the topic."""
    return counts.join(
        catalog.city_by_topic, upper("city_topic") == col("topic_key"), "left"
    ).select(
        *TALLY_KEY,
        _output_key().alias("output_key"),
        least("vote_count", lit(MAX_PUBLISHED_COUNT)).cast("int").alias("vote_count"),
        coalesce("city", "city_topic").alias("city"),
        "zip_code",
        *counts.drop(*TALLY_KEY, "vote_count").columns,
    )


def encode_text_keys(counts: DataFrame) -> DataFrame:
    """Sum counts by the string keys used in key-value stores: 'G|option' and 'C|topic|option'."""
    scope_prefix = when(col("scope") == "city", "C").otherwise("G")
    tally_key = concat_ws("|", scope_prefix, "city_topic", "vote_option").alias(
        "tally_key"
    )
    return counts.groupBy(tally_key).agg(F.sum("vote_count").alias("vote_count"))


def parse_text_keys(counts: DataFrame) -> DataFrame:
    """Parse string keys into scope, city and option, dropping incomplete keys.

    The key format has no escaping, so a topic containing '|' or ':' is truncated at that character.
    """
    key = col("tally_key")
    is_global = key.startswith("G|")
    is_city = key.startswith("C|")
    key_body = substr(key, lit(3))
    key_parts = split(key_body, r"\|", 2)
    output_key = when(is_city, array_join(key_parts, ":")).otherwise(key_body)
    output_key_parts = split(output_key, ":", 2)
    parsed = counts.where(
        is_global | (is_city & (size(key_parts) == 2) & has_text(key_parts[0]))
    ).select(
        key,
        when(is_city, "city").otherwise("global").alias("scope"),
        output_key.alias("output_key"),
        when(is_city, output_key_parts[0]).alias("city_topic"),
        when(is_city, get(output_key_parts, 1))
        .otherwise(key_body)
        .alias("vote_option"),
        "vote_count",
    )
    return parsed.where(~col("city_topic").eqNullSafe("") & (col("vote_option") != ""))


def running_totals(votes: DataFrame) -> DataFrame:
    """Compute the running count per scope, city and option after each vote, ordered by log offset."""
    decoded_votes = materialize(votes.select("log_offset", "city_topic", "vote_option"))
    counts = with_running_aggregates(
        explode_scopes(decoded_votes),
        TALLY_KEY,
        ["log_offset"],
        {"running_count": RunningAggregate(lit(1))},
    )
    return counts.select("log_offset", *TALLY_KEY, "running_count")


def recount(votes: DataFrame) -> DataFrame:
    """Compute vote counts with audit metrics: distinct voters and the first and last vote timestamps."""
    return (
        explode_scopes(
            votes.select(
                "city_topic", "vote_option", "event_ts", upper("user_id").alias("voter")
            )
        )
        .groupBy(*TALLY_KEY)
        .agg(
            count("*").alias("n_votes"),
            count_distinct("voter").alias("n_voters"),
            F.min("event_ts").alias("first_cast"),
            F.max("event_ts").alias("last_cast"),
        )
    )


def lead_timeline(votes: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the cumulative vote count, leading party and lead-change flag for each minute in the log.

    The windows run over counts aggregated by minute and party, so their input does not grow with vote volume.
    """
    counts = (
        votes.join(catalog.party_by_option, "vote_option", "left")
        .groupBy(
            period_start("logged_at", MINUTE).alias("minute_start"),
            upper("letter").alias("party"),
        )
        .agg(count("*").alias("votes"))
    )
    party_total = F.sum("votes").over(
        Window.partitionBy("party").orderBy("minute_start")
    )
    rank_key = when(
        isnotnull("party"), struct((-party_total).alias("minus_votes"), "party")
    )
    minute_totals = (
        counts.withColumn("standing", rank_key)
        .groupBy("minute_start")
        .agg(F.sum("votes").alias("votes"), F.min("standing").alias("standing"))
    )
    # Totals never decrease, so the running minimum of the rank key always identifies the current leader.
    cumulative_window = Window.orderBy("minute_start")
    leader = F.min("standing").over(cumulative_window)
    return minute_totals.select(
        "minute_start",
        F.sum("votes").over(cumulative_window).alias("total_so_far"),
        leader["party"].alias("leader"),
        zeroifnull(-leader["minus_votes"]).alias("leader_votes"),
    ).withColumn(
        "lead_changed", ~col("leader").eqNullSafe(lag("leader").over(cumulative_window))
    )
