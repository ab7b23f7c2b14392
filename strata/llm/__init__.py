"""Preparing text for language-model training: extraction, filtering, de-duplication, mixing, packing."""
