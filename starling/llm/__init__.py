"""Preparing text corpora for language-model training.

Operators on tables of documents and web pages: tokenising, near-duplicate
detection, line and document quality, personal data, language-model scores,
benchmark leaks, URL rules, and file formats for pages and token ids.
``queries`` applies each of them to the stored tables.
"""
