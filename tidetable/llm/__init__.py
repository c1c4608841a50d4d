"""Text preprocessing for language model training: filtering, scoring, deduplication and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators select the
columns they need before adding their own, so extra input columns never cause name collisions.
"""
