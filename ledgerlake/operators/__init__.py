"""Reusable DataFrame operators: version picks, calendars, rankings, upserts."""
