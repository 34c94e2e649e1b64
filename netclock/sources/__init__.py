"""Schema definitions, readers for input tables and text feeds, and job output tables."""
