"""Jobs on nested site visit data: reports, return buyer prediction and article recommendations."""

from millrace.jobs.visits.articles import article_dwell_time, article_recommendations
from millrace.jobs.visits.buyers import return_buyer_model, return_visit_labels
from millrace.jobs.visits.exploration import (
    page_popularity,
    transaction_products,
    visit_hits_flat,
    visitors_by_country,
)
from millrace.jobs.visits.reports import (
    duplicate_visits,
    large_transactions_view,
    sessions_partitioned_table,
    top_products_by_visitors,
)

__all__ = [
    "article_dwell_time",
    "article_recommendations",
    "duplicate_visits",
    "large_transactions_view",
    "page_popularity",
    "return_buyer_model",
    "return_visit_labels",
    "sessions_partitioned_table",
    "top_products_by_visitors",
    "transaction_products",
    "visit_hits_flat",
    "visitors_by_country",
]
