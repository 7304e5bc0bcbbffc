"""consentlake: consent-aware curation of balance-training sensor data on Spark.

Three raw feeds (customer records, phone accelerometer readings and step
trainer device readings) move through a landing, a trusted and a curated
zone.  Each zone rule is a plain DataFrame function, so Catalyst sees the
whole plan; storage, audits, checks and streaming variants are built from
the same functions.
"""

__version__ = "0.1.0"
