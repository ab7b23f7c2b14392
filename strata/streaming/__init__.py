"""Structured Streaming variants of the landing, cleaning and daily-sales jobs."""

from strata.streaming.jobs import DailySalesStream, clean_lines_stream, land_feed_stream

__all__ = ["DailySalesStream", "clean_lines_stream", "land_feed_stream"]
