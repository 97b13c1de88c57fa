"""Generic DataFrame operators, independent of the ticketing domain.

Each is designed for skewed input in which a single key holds a third of all rows.
"""
