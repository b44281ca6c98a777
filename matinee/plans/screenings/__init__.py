"""Screening table jobs: schedule reports, daily capacity limits and table maintenance."""
