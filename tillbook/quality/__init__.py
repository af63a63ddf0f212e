"""Data quality checks for the feeds and outcome tracking for rejected rows."""
