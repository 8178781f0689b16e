"""Default country lookup table for sources that do not provide one."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import TABLES


def load_iso_countries(spark: SparkSession) -> DataFrame:
    """Return the JVM's ISO 3166-1 countries with English names, ordered by alpha-3 code."""
    locale = getattr(spark._jvm, "java.util.Locale")
    regions = [locale("", code) for code in locale.getISOCountries()]
    countries = sorted(
        (r.getISO3Country(), r.getDisplayCountry(locale.ENGLISH)) for r in regions
    )
    rows = [(ordinal, *country) for ordinal, country in enumerate(countries)]
    return spark.createDataFrame(rows, TABLES["CountryCodes"].schema)
