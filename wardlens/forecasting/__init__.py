"""Occupancy and demand forecasts, and models of the factors that drive them."""
