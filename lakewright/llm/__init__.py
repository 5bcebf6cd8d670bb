"""Preparing text corpora for language-model training: identify, filter, de-duplicate,
tokenise and shard documents at cluster scale."""
