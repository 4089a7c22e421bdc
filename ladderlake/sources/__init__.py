"""Sources: landed league responses, account lookups and snapshot documents."""
