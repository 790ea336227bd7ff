"""Input tables, export directories and job output tables."""
