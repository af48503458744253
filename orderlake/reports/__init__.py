"""Sales, customer, product and inventory reports built on the warehouse models."""
