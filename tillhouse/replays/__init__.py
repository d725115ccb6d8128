"""Backfills: run a job over recorded feeds, in the order they arrived, into a new warehouse.

Every function takes a session and the folder of feeds, and returns what the job stored.
"""
