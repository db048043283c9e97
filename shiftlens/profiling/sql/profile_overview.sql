SELECT * FROM scope_overviews
