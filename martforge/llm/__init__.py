"""Preparing text corpora for training language models: tokens, duplicates, quality and mixing."""
