"""Preparing text, conversations, pages and vectors for training language models.

One module per operator, each taking and returning DataFrames; ``jobs`` applies them to the
corpus tables with production settings. Nothing outside this subpackage depends on it.
"""
