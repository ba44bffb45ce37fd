"""Reusable DataFrame transformations that take column names and assume no specific schema."""
