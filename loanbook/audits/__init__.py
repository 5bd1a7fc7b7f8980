"""Constraint and lending rule audits for the loan book. ``jobs`` runs them on a data directory."""
