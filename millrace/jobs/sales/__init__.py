"""Sales jobs over orders and line items: star-schema reports and customer features."""

from millrace.jobs.sales.customers import (
    customer_period_change,
    customer_value_features,
)
from millrace.jobs.sales.star import (
    best_worst_items,
    star_count,
    star_item_averages,
    yearly_sales_decline,
)

__all__ = [
    "best_worst_items",
    "customer_period_change",
    "customer_value_features",
    "star_count",
    "star_item_averages",
    "yearly_sales_decline",
]
