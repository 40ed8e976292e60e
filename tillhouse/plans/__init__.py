"""Batch jobs, each defining its inputs, the operators it applies and its write order."""
