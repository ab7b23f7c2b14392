"""Feed readers and the CSV ingest."""

from strata.sources.feeds import read_feed, read_feeds, read_run_log, read_watermark

__all__ = ["read_feed", "read_feeds", "read_run_log", "read_watermark"]
