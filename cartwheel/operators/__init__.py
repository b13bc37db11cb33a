"""Reusable DataFrame -> DataFrame steps that the report jobs compose."""
