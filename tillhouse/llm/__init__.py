"""Prepare text for training language models: extract, filter, deduplicate, mix, encode and store.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""
