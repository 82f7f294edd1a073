"""Load plans: from the source tables through staging to the dimension and fact tables."""
