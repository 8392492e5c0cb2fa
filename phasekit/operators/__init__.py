"""Generic DataFrame operators for effective-dated tables."""
