"""Readers and writers: Parquet stage tables, JSON Lines, CSV dumps and post shards."""
