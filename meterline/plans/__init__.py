"""Batch jobs and reports, organized as one package per domain.

Modules in each package take and return DataFrames, or take output paths. The package's
``queries`` module binds them to the tables in a data directory, and its ``sql`` directory holds
equivalent plain SQL queries used by the tests.
"""
