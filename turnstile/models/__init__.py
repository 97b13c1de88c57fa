"""Models trained on sales data. Predictive models train only on data before a given cutoff date."""
