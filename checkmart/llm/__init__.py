"""Operators that turn raw documents and logged conversations into training data.

Each module holds one operator with a general interface and one query function
taking (spark, folder of tables) that runs it over a whole table.
"""
