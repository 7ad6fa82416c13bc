"""Reusable DataFrame operators shared by the products."""
