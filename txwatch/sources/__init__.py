"""Readers for the transaction topic, the transaction history and the alert tables."""
