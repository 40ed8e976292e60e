"""Tests for the corpus operators. All texts and pages defined here are synthetic."""
