"""Preparation of text corpora for training language models: filtering, deduplication,
decontamination, pseudonyms and tokenization of a ``documents`` table."""
