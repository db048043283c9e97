SELECT * EXCLUDE (received_at, cells) FROM grid_shifts
