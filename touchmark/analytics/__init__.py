"""Exact reports on campaigns, channels, customers and demand, built from touches and last-touch attribution results."""
