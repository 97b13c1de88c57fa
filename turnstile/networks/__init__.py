"""Trading network analysis: linked accounts, resale chains, influence and suspicious sellers."""
