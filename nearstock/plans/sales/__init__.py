"""Sales, shipment and offer reports."""
