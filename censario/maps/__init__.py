"""Map layers (density grid, roads and boundaries) and the spatial metrics computed from them."""
