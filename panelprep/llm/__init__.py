"""Preparation of text, web pages and embeddings for training language models.

Each module holds one operator that takes any DataFrame with an id and a content column; ``queries``
applies them to the tables of one folder.
"""
