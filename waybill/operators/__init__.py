"""DataFrame -> DataFrame operators of the shipment flow."""
