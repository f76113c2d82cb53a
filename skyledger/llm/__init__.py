"""Prepare text for language model training: filter, deduplicate, score, pack and archive it.

Nothing else in the library imports this subpackage, so its extra dependencies are optional.
"""
