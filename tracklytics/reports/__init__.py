"""Reports on spend, traffic and visitor behaviour."""
