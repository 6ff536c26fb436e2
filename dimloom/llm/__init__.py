"""Operators that clean, deduplicate and tokenize text for language-model training.

Each module holds one operator as functions over DataFrames;
``dimloom.llm.queries`` applies each of them to a folder of tables.
"""
