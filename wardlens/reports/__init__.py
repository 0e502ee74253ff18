"""Reports for operations teams, computed from trust-days and region-days."""
