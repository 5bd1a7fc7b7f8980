"""Tests for the loanbook package."""
