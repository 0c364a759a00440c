"""DataFrame operators: conforming transforms, joins over time, graphs, sketches, change
feeds, validation and table generation."""
