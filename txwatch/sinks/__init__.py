"""Writers for the alert store and the transaction history."""
