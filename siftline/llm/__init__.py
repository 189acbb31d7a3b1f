"""Prepare a text corpus for training language models: extract, filter, deduplicate, pack and shard it."""
