"""Generic distributed operators that Spark does not provide, independent of census and school logic."""
