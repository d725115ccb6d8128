"""Definitions and DataFrame plans for the retail model. This package does not write tables."""
