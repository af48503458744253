"""Change history that overwrite loads would lose: order versions, customer changes and prices."""
