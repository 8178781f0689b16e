"""Map free-text country names to alpha-3 codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime.workspace import materialize

# Exact-match replacements applied before the country lookup.
COUNTRY_ALIASES = {"UK": "United Kingdom"}


def with_country(
    df: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Add ``Country``: the ``ShipCountry`` with aliases resolved."""
    return df.withColumn("Country", F.col("ShipCountry")).replace(
        aliases, subset=["Country"]
    )


def with_country_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``Code`` of the first listed country matching ``Country``, and the ``Matches`` count.

    A country matches if its name contains the value or its code equals it. Rather than comparing
    each row with each country, all name substrings and codes are precomputed. This turns the
    search into an equi-join against a lookup table whose size is independent of the input.
    """
    substrings = (
        countries.filter("CountryName != ''")
        .selectExpr("*", "explode(sequence(1, length(CountryName))) AS first")
        .selectExpr(
            "*", "explode(sequence(1, length(CountryName) - first + 1)) AS size"
        )
        .selectExpr(
            "substring(CountryName, first, size) AS Country", "Ordinal", "Alpha3"
        )
    )
    codes = countries.filter("Alpha3 != ''").selectExpr(
        "Alpha3 AS Country", "Ordinal", "Alpha3"
    )
    lookup = (
        substrings.union(codes)
        .distinct()
        .groupBy("Country")
        .agg(F.min_by("Alpha3", "Ordinal").alias("Code"), F.count("*").alias("Matches"))
    )
    joined = df.join(materialize(lookup, "country-index"), "Country", "left")
    return joined.fillna(0, ["Matches"])
