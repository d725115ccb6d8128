"""Analyses and audits that supplement the dashboard.

Each has two entry points: a DataFrame transformation that can run on persisted warehouse tables, and a
query that takes a SparkSession and a raw feed directory and derives its input tables on the fly.
"""
