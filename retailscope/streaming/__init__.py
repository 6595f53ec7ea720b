"""Structured Streaming jobs: incremental ingest of landing web order files."""

from retailscope.streaming.web_ingest import (
    ingest_batch,
    landing_stream,
    read_customer_tiers,
    read_monthly_sales,
    read_orders,
    start_web_ingest,
)

__all__ = [
    "ingest_batch",
    "landing_stream",
    "read_customer_tiers",
    "read_monthly_sales",
    "read_orders",
    "start_web_ingest",
]
