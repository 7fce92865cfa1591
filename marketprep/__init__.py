"""Spark jobs that prepare and audit daily market data.

Vendor feeds are normalized and merged into one daily price master; the
master is audited for integrity, continuity and outliers; corporate actions
become a split log that back-adjusts prices; sparse rate announcements
become dense monthly curves; dividend pages become a payment ledger.  Every
job is a function from DataFrames to a DataFrame, so jobs compose into one
lazily planned Spark query.
"""

__version__ = "0.1.0"
