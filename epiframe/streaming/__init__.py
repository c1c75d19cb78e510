"""Structured Streaming jobs over landed case extracts and feed pages.

Every job reads its source with an explicit schema, keeps progress in a
checkpoint folder and writes through a sink that is idempotent per
micro-batch, so a stop and restart at any point neither loses nor repeats
rows.
"""
