"""Multi-phase jobs that orchestrate the other packages."""
