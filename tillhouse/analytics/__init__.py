"""Star schema analytics that go beyond the standard reports."""
