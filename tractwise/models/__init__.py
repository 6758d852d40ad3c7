"""Binary classifiers and hyperparameter tuning.

A classifier is an immutable set of hyperparameters. ``fit`` takes a DataFrame of training examples
(``name``, ``label``, ``features``) and returns a model, whose ``score`` method replaces
``features`` with ``probability`` and ``prediction``. ``cross_predict`` returns out-of-fold
predictions for a DataFrame with a ``fold`` column.
"""
