"""Reading input tables, and writing outputs, intermediate results and catalog tables."""
