"""Payment reminders and the operations summary. Messages are written to an outbox table."""
