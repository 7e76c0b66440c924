"""Finished goods: stock per model, sales, deliveries, pallets and transfers between sites."""
