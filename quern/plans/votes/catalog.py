"""City and party reference data for the voting pipeline."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    transform,
    upper,
    when,
)

from quern.functions.text import has_text, slugify
from quern.operators.bounded import broadcast_if_small
from quern.sources.json_files import read_json_arrays_any_case
from quern.sources.tables import read_table

# Schemas of the two catalog files. A missing EntryId defaults to the entry's 1-based position in its file.
CITY_FILE_SCHEMA = (
    "EntryId bigint, RealCityName string, ASCIICityName string, Zipcode int"
)
PARTY_FILE_SCHEMA = "EntryId bigint, RealPartyName string, PartyLetter string"

# City columns included in each vote record.
CITY_COLUMNS = ("city_topic", "city", "zip_code")


def _catalog_order() -> list:
    return ["zip_code", upper("city"), "entry_id"]


@dataclass(frozen=True)
class Catalog:
    """Valid city and party entries, and the lookup tables derived from them."""

    cities: DataFrame
    parties: DataFrame

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Catalog":
        """Build a catalog from the cities with a zip code and both names, and the parties with a letter."""
        zip_text = col("zip_code").cast("string")
        is_city = (
            (col("kind") == "city")
            & isnotnull("zip_code")
            & has_text("real_name")
            & has_text("ascii_name")
        )
        cities = entries.where(is_city).select(
            "entry_id",
            concat_ws("-", zip_text, slugify("ascii_name", fallback="city")).alias(
                "city_topic"
            ),
            concat_ws(" - ", zip_text, "real_name").alias("display_name"),
            col("real_name").alias("city"),
            "ascii_name",
            "zip_code",
        )
        parties = entries.where((col("kind") == "party") & has_text("letter")).select(
            "entry_id",
            "letter",
            upper("letter").alias("vote_option"),
            col("real_name").alias("display_name"),
        )
        return cls(cities, parties)

    @classmethod
    def load(
        cls, spark: SparkSession, cities_path: str, parties_path: str
    ) -> "Catalog":
        """Read and validate the city and party JSON array files. Property names are case-insensitive."""
        entry_id = coalesce("EntryId", col("position") + 1).alias("entry_id")
        cities = read_json_arrays_any_case(spark, cities_path, CITY_FILE_SCHEMA).select(
            entry_id,
            lit("city").alias("kind"),
            col("RealCityName").alias("real_name"),
            col("ASCIICityName").alias("ascii_name"),
            col("Zipcode").alias("zip_code"),
        )
        parties = read_json_arrays_any_case(
            spark, parties_path, PARTY_FILE_SCHEMA
        ).select(
            entry_id,
            lit("party").alias("kind"),
            col("RealPartyName").alias("real_name"),
            col("PartyLetter").alias("letter"),
        )
        return cls.from_entries(
            cities.unionByName(parties, allowMissingColumns=True)
        ).checked()

    def checked(self) -> "Catalog":
        """Return this catalog, or raise ValueError on an empty table or a duplicate city topic or party letter."""
        codes = self.cities.select(
            lit("city").alias("kind"), upper("city_topic").alias("code")
        ).union(self.parties.select(lit("party"), "vote_option"))
        first_duplicate = F.min(when(col("count") > 1, col("code")))
        duplicate_by_kind = dict(
            codes.groupBy("kind", "code")
            .count()
            .groupBy("kind")
            .agg(first_duplicate)
            .collect()
        )
        for kind in ("city", "party"):
            if kind not in duplicate_by_kind:
                raise ValueError(f"The {kind} catalog is empty.")
            if duplicate_by_kind[kind] is not None:
                raise ValueError(
                    f"The {kind} catalog lists {duplicate_by_kind[kind]!r} more than once."
                )
        return self

    def listing(self) -> DataFrame:
        """List all cities and parties with their display rank and code (city topic or party letter)."""

        def rank_entries(
            entries: DataFrame, kind: str, code_column: str, order_by: list
        ) -> DataFrame:
            rank = row_number().over(Window.orderBy(*order_by)).alias("list_rank")
            labels = [lit(kind).alias("kind"), col(code_column).alias("code")]
            return entries.select("entry_id", *labels, "display_name", rank)

        cities = rank_entries(self.cities, "city", "city_topic", _catalog_order())
        return cities.union(
            rank_entries(self.parties, "party", "letter", ["vote_option"])
        )

    @cached_property
    def city_by_identifier(self) -> DataFrame:
        """City lookup table keyed by upper-cased topic, display name, real name, ASCII name or zip code.

        When ``n_candidates`` cities share an identifier, it resolves to the last one in catalog order.
        """
        identifier_columns = [
            "city_topic",
            "display_name",
            "city",
            "ascii_name",
            col("zip_code").cast("string"),
        ]
        identifiers = array_distinct(
            transform(array(*identifier_columns), lambda name: upper(name))
        )
        resolved_city = max_by(struct(*CITY_COLUMNS), struct(*_catalog_order()))
        lookup = (
            self.cities.withColumn("identifier", explode(identifiers))
            .groupBy("identifier")
            .agg(
                count("*").cast("int").alias("n_candidates"),
                resolved_city.alias("meant"),
            )
        )
        return broadcast_if_small(
            lookup.select("identifier", "n_candidates", "meant.*")
        )

    @cached_property
    def city_by_topic(self) -> DataFrame:
        """Lookup table from upper-cased ``topic_key`` to city name and zip code."""
        return broadcast_if_small(
            self.cities.select(
                upper("city_topic").alias("topic_key"), "city", "zip_code"
            )
        )

    @cached_property
    def party_by_option(self) -> DataFrame:
        """Lookup table from upper-cased ``vote_option`` to the party's ``letter`` in its original case."""
        return broadcast_if_small(self.parties.select("vote_option", "letter"))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the cities and parties from the ``catalog_entries`` table in ``data_dir``."""
    return Catalog.from_entries(read_table(spark, data_dir, "catalog_entries"))
