"""Reusable DataFrame operators: windows, rolling frames, time joins, top-k, CDC."""
