"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, vectors or pages as
``DataFrame -> DataFrame`` functions, and a job that reads the table from a folder.
"""
