"""Text preprocessing for language-model training: cleaning, filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. Its README describes the operators.
"""
