"""Reusable DataFrame steps: dictionaries, profiles, rollups and checks."""
