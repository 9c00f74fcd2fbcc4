"""Preparation of text corpora for training language models.

Operators over documents and web pages: quality scores and rules, exact and near
deduplication, main-text extraction, WARC archives, source mixing, fingerprints and
byte-level BPE.  Nothing outside this package depends on it.
"""
