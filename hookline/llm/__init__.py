"""Corpus preparation for language-model training data.

Each module holds one job over a table of documents: token accounting, secret
and personal-data scans, line-level quality rules, near-duplicate and
repeated-passage removal, toxicity scores, licence detection, source mixing
and benchmark decontamination.
"""
