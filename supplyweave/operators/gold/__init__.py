"""Gold-layer business views: demand, inventory, suppliers, shipments, replenishment and health."""
