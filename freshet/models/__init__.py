"""Models trained on the warehouse and the wide table."""
