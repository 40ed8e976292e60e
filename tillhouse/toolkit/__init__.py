"""Generic DataFrame utilities for data skew, global ordering, graphs and scratch storage."""
