"""Prepare a text corpus for training language models: filter, deduplicate, scan, tokenize and pack it.

Row-wise operators map a text column to a struct column. They never shuffle, return one result per
row (including duplicate rows and null ids), and treat null text as an empty string. They add no
columns, so there are no column name collisions. Operators that compare or combine rows take
DataFrames and read only the columns that they specify.
"""
