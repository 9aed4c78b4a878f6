"""Fitted preprocessing state, classifiers and the model store.

Parameters are learned once, in ``fit``, and are immutable afterwards, so a customer's features and
score never depend on the other rows in the batch or stream.
"""
