"""Published population counts: series, the territorial panel, growth, corrections and report tables."""
