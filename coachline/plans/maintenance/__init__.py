"""Jobs on the maintenance table: vehicle health, service urgency, spare parts and certificates."""
