"""Preparation of text and embedding corpora for model training.

Deduplication at document, passage, line and vector level, toxicity and
quality scoring, personal-data detection, source mixing and tokenisation.
Nothing outside this package imports it.
"""
