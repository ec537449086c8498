"""Tokenization, detokenization and file storage for token ids."""
