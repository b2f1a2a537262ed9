"""Population by age and sex: structure, pyramids, cohorts, estimates and municipality clustering."""
