"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

The rest of the library does not depend on this package. ``queries`` has an entry point for each
operator. See this package's README.md for their algorithms and costs.
"""
