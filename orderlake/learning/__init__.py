"""Machine learning models trained on the order history.

Each model trains only on rows before a cutoff date, leaving later rows for evaluation. Sums are
exact or rounded before use, so results do not depend on how the input is partitioned.
"""
