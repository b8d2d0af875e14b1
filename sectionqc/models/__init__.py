"""Models that are fitted on Spark. Each has a fit step and a separate step that scores new data."""
