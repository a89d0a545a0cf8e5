"""DataFrame operators the monitoring rules are built from."""
