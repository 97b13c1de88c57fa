"""Turnstile: a bronze, silver and gold data lake for a ticket resale marketplace, on PySpark."""
