"""Load raw market reports into typed tables and audit the landing archive.

A report is a CSV file with several record types. ``C`` lines are the banner, comments and the trailer. An ``I`` line
is the header for one schema version of a table, and the ``D`` lines with the same group, table and version are its rows.
"""
