"""Data sources for reports: the archive, capture files and the live feed."""
