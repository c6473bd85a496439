"""The streaming job: landed tagged lines to keyed tables, one micro-batch at a time."""
