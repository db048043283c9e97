SELECT * FROM grid_blocks
