"""Reusable DataFrame operators: cohorts, classes, contrasts, statistics, timelines, text."""
