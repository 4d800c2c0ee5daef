"""Preparation of text corpora for language-model training.

One module per step: quality and toxicity scores, secrets, near-duplicates,
fingerprints, mixing, packing, sharding, web archives and vector search.
Nothing else in the library imports this package.
"""
