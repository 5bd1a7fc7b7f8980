"""Read-only analyses of the portfolio. ``jobs`` runs them on a data directory."""
