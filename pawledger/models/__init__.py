"""Predictions and statistical models.

Features are categorical, so every model is fitted on counts per feature combination instead of one
row per animal. The fit is equivalent, and iteration cost does not grow with the number of animals.
"""
