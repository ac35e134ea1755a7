"""Preparing text corpora for language-model training: identify, clean, score, encode and store documents."""
