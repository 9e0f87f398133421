"""Reading and writing shop data: raw tables, CSV, JSON snapshots, warehouse."""
