"""Batch jobs that refresh the warehouse. Each can be interrupted at any point and safely rerun."""
