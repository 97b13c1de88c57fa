"""Allow or block pages using wildcard URL rules. See ``filters`` for the entry points."""
