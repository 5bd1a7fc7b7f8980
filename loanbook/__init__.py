"""Reports, audits, servicing jobs, streams and risk models for a book of fixed-term loans."""

__version__ = "0.1.0"
