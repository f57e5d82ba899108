"""Text preprocessing for language models: filtering, deduplication, mixing, scoring, tokenization and vector search.

The rest of the library does not depend on this package.
"""
