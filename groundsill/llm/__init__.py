"""Operators that prepare text corpora for training language models.

Nothing else in Groundsill imports this subpackage. See its ``README.md`` for an overview.
"""
