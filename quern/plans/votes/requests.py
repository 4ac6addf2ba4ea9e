"""Validate vote requests and resolve their target cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    format_string,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    regexp_replace,
    struct,
    upper,
    when,
)

from quern.functions.numbers import percent_share
from quern.functions.text import normalized
from quern.plans.votes.catalog import CITY_COLUMNS, Catalog


def validate_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Normalise each option and add a ``status`` ('accepted', 'required' or 'unknown') and any error ``message``."""
    option = col("vote_option")
    is_blank = option == ""
    is_unknown = isnull("letter")
    return (
        requests.withColumn("vote_option", coalesce(normalized(option), lit("")))
        .join(catalog.party_by_option, "vote_option", "left")
        .select(
            *requests.columns,
            when(is_blank, "required")
            .when(is_unknown, "unknown")
            .otherwise("accepted")
            .alias("status"),
            when(is_blank, "Option is required.")
            .when(is_unknown, format_string("Unknown option '%s'.", option))
            .alias("message"),
        )
    )


def is_accepted() -> Column:
    """Return a predicate matching requests that passed validation."""
    return col("status") == "accepted"


def _explode_targets(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per target. A request without targets yields one row with a null ``target``."""
    return requests.withColumn("target", explode_outer("target_topics")).drop(
        "target_topics"
    )


def _with_target_city(requests: DataFrame, catalog: Catalog, how: str) -> DataFrame:
    targets = _explode_targets(requests).withColumn("identifier", normalized("target"))
    return targets.join(catalog.city_by_identifier, "identifier", how)


def _voter_id(request_id: Column) -> Column:
    """Derive a name-based GUID from the request ID, so it is stable across task retries."""
    digest = md5(concat(lit("vote-request:"), request_id.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def explode_to_votes(accepted_requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one keyed vote per request and distinct target city, or one with a null city if no target resolves."""
    city = when(isnotnull("city_topic"), struct(*CITY_COLUMNS))
    key_prefix = coalesce(col("zip_code").cast("string"), lit("GLOBAL"))
    return (
        _with_target_city(accepted_requests, catalog, "left")
        .groupBy("request_id", "vote_option", col("received_at").alias("event_ts"))
        .agg(collect_set(city).alias("cities"))
        .select("request_id", "vote_option", "event_ts", inline_outer("cities"))
        .withColumn("record_key", concat_ws("|", key_prefix, "vote_option"))
        .withColumn("user_id", _voter_id(col("request_id")))
    )


def count_identifier_usage(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each requested identifier with its usage count, number of candidate cities and resolved city."""
    return (
        _explode_targets(requests)
        .groupBy(normalized("target").alias("identifier"))
        .agg(count("*").alias("n_mentions"))
        .where(col("identifier") != "")
        .join(catalog.city_by_identifier, "identifier", "left")
        .fillna({"n_candidates": 0})
    )


def selection_counts(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the requests that select each city. Targets are matched untrimmed, and a null list selects all cities."""
    explicit_counts = (
        _explode_targets(requests)
        .join(catalog.city_by_identifier, upper("target") == col("identifier"))
        .groupBy("city_topic")
        .agg(count_distinct("request_id").alias("n_named"))
    )
    select_all_count = requests.where(isnull("target_topics")).agg(count("*")).scalar()
    counts = (
        catalog.cities.select("city_topic")
        .join(explicit_counts, "city_topic", "left")
        .fillna({"n_named": 0})
    )
    return counts.withColumn("n_selected", col("n_named") + select_all_count)


def city_leaders(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate requests, count them by resolved city, and return each city's leading party and its vote share."""
    votes = _with_target_city(
        validate_requests(requests, catalog).where(is_accepted()), catalog, "inner"
    )
    results = (
        votes.groupBy("city_topic", "vote_option")
        .agg(count_distinct("request_id").alias("votes"))
        .groupBy("city_topic")
        .agg(
            F.sum("votes").alias("total_votes"),
            min_by("vote_option", struct(-col("votes"), "vote_option")).alias("leader"),
            F.max("votes").alias("leader_votes"),
        )
    )
    return (
        catalog.cities.select("city_topic")
        .join(results, "city_topic", "left")
        .fillna({"total_votes": 0, "leader_votes": 0})
        .withColumn("share_pct", percent_share(col("leader_votes"), col("total_votes")))
    )
