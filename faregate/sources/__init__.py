"""Reading landed exports and writing tables."""
