"""Readers for the landing feeds: typed tables and raw JSON lines."""

from consentlake.sources.landing import LandingFeeds, read_feed_table, read_landing

__all__ = ["LandingFeeds", "read_feed_table", "read_landing"]
