"""Whole jobs that read the raw tables and run one or several reports."""
