"""Text preprocessing for language model training: cleaning, scoring, formatting, packing and sharding.

Most operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this package.
"""
