"""Where data comes from and goes: raw families, legacy CSV exports, staging and stored tables."""
