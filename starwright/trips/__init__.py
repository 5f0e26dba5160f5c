"""Taxi trips: data quality, physical layout, fare models and rolling forecasts."""
