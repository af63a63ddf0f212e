"""Exact reports on revenue, customers and the transaction lifecycle."""
