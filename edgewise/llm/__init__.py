"""Corpus preparation for language-model training: cleaning, deduplication, decontamination, tokenizing."""
