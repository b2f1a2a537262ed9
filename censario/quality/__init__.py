"""Data quality checks that detect source inconsistencies before joins or aggregations mask them."""
