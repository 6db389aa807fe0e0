"""Operators for preparing training text and embeddings: filtering, de-duplication, tokenizing, packing, web archives."""
