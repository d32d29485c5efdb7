"""Features and analyses specific to a rental-listing site."""
