"""Machine learning models trained on warehouse data.

Predictive models hold out the most recent days and train only on earlier data, so predictions
can be evaluated against actual outcomes.
"""
