"""Data quality audits covering feed profiles, rule violations and data loss."""
