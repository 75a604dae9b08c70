"""Inventory of the air-quality stations, which their facts declare themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.plans.warehouse import Warehouse
from stratus.schemas import INVENTORY_COLUMNS, INVENTORY_KEY


def widen_air_inventory(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Widen the stored years of air stations by those of some facts, such as the ones a
    load added; returns the whole inventory.

    Facts without a value count for nothing. Years never narrow, so repeating a
    call changes nothing. Weather rows stay as their newest file states them."""
    stored = wh.inventory()
    is_air = F.col("source") == "openaq"
    year = F.year("date_")
    seen = facts.where(is_air & F.col("data_value").isNotNull()).groupBy(*INVENTORY_KEY, "source")
    seen = seen.agg(F.min(year).alias("from_year"), F.max(year).alias("until_year"))
    air = stored.where(is_air).unionByName(seen).groupBy(*INVENTORY_KEY, "source")
    air = air.agg(F.min("from_year").alias("from_year"), F.max("until_year").alias("until_year"))
    rest = stored.where(~F.coalesce(is_air, F.lit(False)))
    wh.replace("inventory", rest.unionByName(air).select(*INVENTORY_COLUMNS))
    return wh.inventory()
