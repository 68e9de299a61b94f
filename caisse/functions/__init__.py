"""Column expressions evaluated by Spark over whole tables."""
