"""Batch jobs and reports, with one package per subject area.

Modules in each package take DataFrames or warehouse tables. The package's ``queries`` module runs each
job on a directory of input tables, and the ``.sql`` files hold equivalent queries for cross-checking.
"""
