"""Native Spark column expressions that return null for invalid values instead of raising an error."""
