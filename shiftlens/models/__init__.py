"""Small statistical models of staffing, trained and applied as Spark jobs."""
