"""Build, load and refresh the star schema."""
