"""Relational building blocks shared by the jobs: de-duplication, ordered
scans that survive hot keys, sessions, panes for sliding windows, lateness and
dimension lookups."""
