"""The six audits, the input checks that can reject a project, and the resulting scorecard.

Every function maps DataFrames to a DataFrame and handles all projects and snapshots at once.
An audit's ``counts`` returns the DataFrames that `operators.files.section_totals` sums per section,
and its ``problems`` (``build_findings`` for coordinates) returns its rows for the findings table.
"""
