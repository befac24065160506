"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or of web pages);
``queries`` applies them to a folder of tables with production parameters.
"""
