"""Cleaning and data quality reporting for manually entered customer data."""
