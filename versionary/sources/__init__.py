"""Reading tables, typing and cleaning snapshot feeds, and writing catalog tables."""
