"""Input readers and validation rules for incoming records."""
