"""Operators for preparing language-model training text.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to a folder of landed tables. Unless a docstring says
otherwise, ``docs`` has the columns ``doc_id`` (integer) and ``text`` (string), a
null text counts as empty, and further columns, whatever their names, are ignored.
"""
