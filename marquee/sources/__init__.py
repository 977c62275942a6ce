"""Reading and writing input exports and result tables."""
