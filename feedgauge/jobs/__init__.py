"""Entry points for a scheduler: each reads its sources, writes its tables and can be retried."""
