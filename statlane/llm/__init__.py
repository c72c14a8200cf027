"""Preparation of language-model training data: de-duplication, filtering, tokenising, packing."""
