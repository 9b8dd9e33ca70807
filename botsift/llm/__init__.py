"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents (or web pages):
benchmark decontamination, quality rules, subword encoding, toxicity scores,
near-duplicate documents and lines, secret scans, sharding, language
identification and web archives.  Each ends with the job that applies it to a
table folder.  Nothing else in the library imports this package.
"""
