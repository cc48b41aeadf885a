"""Preparation of text corpora for training language models: quality, duplicates, mixing,
tokens, shards, licences, version fingerprints and chat formatting."""
