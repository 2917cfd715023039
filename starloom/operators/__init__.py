"""Reusable DataFrame operators of the warehouse loads."""
