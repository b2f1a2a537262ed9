"""Read source tables and delivered files, and write results."""
