"""Public ledger jobs: block totals and money flows."""

from millrace.jobs.ledger.blocks import block_summary
from millrace.jobs.ledger.flows import temporal_coin_flows, trace_coin_flows
from millrace.jobs.ledger.statements import address_statements

__all__ = [
    "address_statements",
    "block_summary",
    "temporal_coin_flows",
    "trace_coin_flows",
]
