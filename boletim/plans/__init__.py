"""The panel's queries, built from ``functions`` and ``operators``.

Each function takes DataFrames (and parameters) and returns a DataFrame; the
caller owns the session and decides where the inputs come from.
"""
