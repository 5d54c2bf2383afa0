"""Fields read from the JSON documents carried by merchants and credit decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level key of a credit decision's context; the dot belongs to the key.
MONTHLY_SALES_PATH = '$["merchant.average_monthly_sales"]'
# Province of the first legal business address of a merchant.
PROVINCE_PATH = "$.legal_business_address[0].province"


def monthly_sales(offer_context: Column) -> Column:
    """Declared average monthly sales as a whole number, rounded half away from zero.

    Numbers and numeric text count; malformed JSON, a missing key or a
    non-numeric value give NULL.
    """
    value = F.try_variant_get(F.try_parse_json(offer_context), MONTHLY_SALES_PATH, "string")
    return F.round(value.try_cast("decimal(38,18)"), 0).cast("bigint")


def province(addresses: Column) -> Column:
    """Province of the first legal business address, unchanged; NULL when absent or malformed."""
    return F.try_variant_get(F.try_parse_json(addresses), PROVINCE_PATH, "string")
