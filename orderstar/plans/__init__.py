"""Jobs of the warehouse: star-schema models, the build, measures and quality checks."""
