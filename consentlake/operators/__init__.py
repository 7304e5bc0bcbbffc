"""DataFrame-to-DataFrame rules: zone gates, audits, checks, erasure, upserts."""
