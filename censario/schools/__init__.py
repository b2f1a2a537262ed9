"""The school register: cleaning, indicators, geocoding, history and its data dictionary."""
