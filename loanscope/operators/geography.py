"""Metro and county lookups and the map records built on them.

The county crosswalk is a fixed-size reference table (one row per county),
so its derived lookups are small and are broadcast, after a size check,
into joins with the much larger report tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.session import bounded_broadcast

DEFAULT_MAP_STATES = ("CA", "FL")


def msa_names(crosswalk: DataFrame) -> DataFrame:
    """Metro code and name: divisions and undivided metros, plus parent metros.

    Codes are the division code when the county lies in a division, else
    the metro code; parent metros of divisions are added when their code
    is not already listed. NULL codes are dropped.
    """
    code = F.coalesce("msad_code", "cbsa_code")
    name = F.coalesce("msad_name", "cbsa_name")
    own = crosswalk.select(code.alias("msa"), name.alias("name")).where(F.col("msa").isNotNull()).distinct()
    parents = (crosswalk.select(F.col("cbsa_code").alias("msa"), F.col("cbsa_name").alias("name"))
               .where(F.col("msa").isNotNull()).distinct()
               .join(own.select("msa"), "msa", "left_anti"))
    return own.unionByName(parents)


def msa_county_mapping(crosswalk: DataFrame) -> DataFrame:
    """Counties under their metro and, when divided, also under their division."""
    cols = ["state_fips", "county_fips", "county", "state_abbreviation"]
    metro = crosswalk.select(F.col("cbsa_code").alias("msa"), F.col("cbsa_name").alias("msa_name"),
                             *cols).distinct()
    division = (crosswalk.where(F.col("msad_code").isNotNull())
                .select(F.col("msad_code").alias("msa"), F.col("msad_name").alias("msa_name"), *cols))
    return metro.unionByName(division)


def county_default_rates(by_msa: DataFrame, crosswalk: DataFrame,
                         states=DEFAULT_MAP_STATES) -> DataFrame:
    """Each metro's default rate and balance copied onto its counties.

    A county matches the metro equal to its division code, else its metro
    code; loans coded to the parent of a divided metro match no county. The
    copied balances repeat across counties and must not be summed.
    """
    counties = bounded_broadcast(
        crosswalk.where(F.col("state_abbreviation").isin(*states)).select(
            F.coalesce("msad_code", "cbsa_code").alias("_msa"),
            F.lower("state_abbreviation").alias("state"), "county_fips", "county",
            F.coalesce("msad_name", "cbsa_name").alias("msa_name")))
    return (by_msa.join(counties, F.col("msa") == F.col("_msa"), "inner")
            .select("state", "county_fips", "county", "msa_name", "default_rate", "balance"))


def state_map_records(by_state: DataFrame) -> DataFrame:
    """Map records per state: ``hc-key`` such as ``us-ca`` and ``value``."""
    return by_state.where(F.col("property_state").isNotNull()).select(
        F.concat(F.lit("us-"), F.lower("property_state")).alias("hc-key"),
        F.round("default_rate", 4).alias("value"))


def county_map_records(counties: DataFrame) -> DataFrame:
    """Map records per county: ``hc-key`` such as ``us-ca-001``, value, metro name."""
    return counties.select(
        F.col("state"),
        F.concat(F.lit("us-"), F.col("state"), F.lit("-"),
                 F.format_string("%03d", F.col("county_fips"))).alias("hc-key"),
        F.round("default_rate", 4).alias("value"), "msa_name")


def to_json_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row (NULL fields omitted), numbers rounded to 4 places."""
    cols = columns or df.columns
    rounded = [F.round(F.col(f"`{c}`"), 4).alias(c) if dict(df.dtypes)[c] in ("double", "float")
               else F.col(f"`{c}`") for c in cols]
    return df.select(F.to_json(F.struct(*rounded)).alias("json"))
