"""Data sources and storage: feeds, databases, CSV directories and tables."""
