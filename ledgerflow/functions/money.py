"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_amount(revenue: Column | str = "Revenue", rate: Column | str = "Discount_Applied") -> Column:
    """Money discounted on a sale, from its net revenue and discount rate.

    Revenue is net of discount, so the gross is ``revenue / (1 - rate)`` and the
    discount ``gross * rate``; the result is rounded half away from zero to two
    decimals (Spark rounds doubles on their shortest decimal text, so 1.005
    becomes 1.01). A rate of exactly 1 divides by zero and gives null; rates
    outside [0, 1) and refunds are computed as given.
    """
    revenue = F.col(revenue) if isinstance(revenue, str) else revenue
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.round(F.try_divide(revenue, F.lit(1.0) - rate) * rate, 2)
