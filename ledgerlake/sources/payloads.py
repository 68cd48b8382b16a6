"""Parse landed price-provider responses.

A good body is a JSON object from provider id to an object with a numeric
``usd`` member. Bodies are parsed into variants, which keep JSON numbers exact
and tell numbers, strings, nulls and absent members apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*NUMBER_TYPES) | type_name.startswith("DECIMAL")


def entries(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct payload and member of its object body.

    Columns: ``fetched_at, body_ok, provider_id, value_kind, usd_kind, price_usd``.
    Bodies that are null, not JSON or not an object give one row with
    ``body_ok`` false and a null ``provider_id``. ``price_usd`` is the ``usd``
    number rounded half away from zero to 10 places when it is a number.
    """
    landed = payloads.select("fetched_at", "body")
    parsed = ((landed.distinct() if distinct else landed)
              .withColumn("_v", F.try_parse_json("body"))
              .withColumn("body_ok", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))))
    bad = parsed.filter(~F.col("body_ok")).select(
        "fetched_at", "body_ok", F.lit(None).cast("string").alias("provider_id"),
        F.lit(None).cast("string").alias("value_kind"), F.lit(None).cast("string").alias("usd_kind"),
        F.lit(None).cast("decimal(38,10)").alias("price_usd"))
    members = (parsed.filter(F.col("body_ok"))
               .select("fetched_at", "body_ok",
                       F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("provider_id", "_m")))
    usd = F.try_variant_get(F.col("_m"), "$.usd", "variant")
    value_kind = F.schema_of_variant("_m")
    usd_kind = F.when(value_kind.startswith("OBJECT"), F.schema_of_variant(usd))
    price = F.when(_is_number(usd_kind),
                   F.try_variant_get(usd, "$", "string").try_cast("decimal(38,10)"))
    good = members.select("fetched_at", "body_ok", "provider_id", value_kind.alias("value_kind"),
                          usd_kind.alias("usd_kind"), price.alias("price_usd"))
    return good.unionByName(bad)


def quotes(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """``(fetched_at, provider_id, price_usd)`` for every numeric ``usd`` quote, identical rows once."""
    rows = (entries(payloads, distinct).filter(F.col("price_usd").isNotNull())
            .select("fetched_at", "provider_id", "price_usd"))
    return rows.distinct() if distinct else rows
