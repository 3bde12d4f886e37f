"""Batch jobs and reports.

Functions that take a `Lake` are jobs: they read and write stored tables. Functions that take
DataFrames are reports or job steps, and do not modify any table.
"""
