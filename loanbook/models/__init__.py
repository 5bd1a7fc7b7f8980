"""Statistical models of default, repayment and growth, fitted with Spark and run via ``jobs``."""
