"""Operators that turn raw documents, pages and chats into language-model training data.

Each module holds one operator with a general interface over DataFrames;
``kassa.llm.queries`` applies them to stored tables.
"""
