"""Sales volumes and prices."""
