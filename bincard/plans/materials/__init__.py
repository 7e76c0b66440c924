"""Bills of materials, material requirements, and part and product costing."""
