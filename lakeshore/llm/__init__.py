"""Operators for preparing language-model training text.

Each module holds one operator: its general functions take DataFrames and
parameters, and its ``run_*`` function applies it to the tables of a folder.
"""
