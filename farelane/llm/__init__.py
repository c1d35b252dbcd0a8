"""Operators that prepare text, pages and embeddings as training data.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the stored tables of a folder.
"""
