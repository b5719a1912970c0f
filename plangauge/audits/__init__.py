"""Data-quality audits to review before relying on an indicator."""
